WITH visits AS (
    SELECT month_no - min(month_no) OVER person AS months_since, min(month_no) OVER person AS cohort,
           count(*) OVER person AS visits_so_far
    FROM (
        SELECT DISTINCT person_id, ano * 12 + mes - 1 AS month_no
        FROM ({{decoded_raw}})
        WHERE person_id IS NOT NULL AND mes BETWEEN 1 AND 12
    )
    WINDOW person AS (PARTITION BY person_id ORDER BY month_no)
)
SELECT cohort // 12 AS ano, cohort % 12 + 1 AS mes, months_since, count(*) AS n_seen,
       count(*) FILTER (visits_so_far = months_since + 1) AS n_unbroken,
       n_seen / first(n_seen) OVER (PARTITION BY cohort ORDER BY months_since) AS retention
FROM visits
GROUP BY cohort, months_since
