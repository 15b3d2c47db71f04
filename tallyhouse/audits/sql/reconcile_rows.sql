SELECT * EXCLUDE (is_left), count(*) FILTER (is_left) AS left_n, count(*) FILTER (NOT is_left) AS right_n
FROM (
    SELECT *, true AS is_left FROM survey_curated
    UNION ALL BY NAME
    SELECT *, false AS is_left FROM survey_serving
)
GROUP BY ALL
HAVING left_n <> right_n
