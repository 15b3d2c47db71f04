WITH RECURSIVE baskets AS (
    SELECT list_where(
               regexp_extract_all('{{answer_columns}}', '\w+'),
               list_transform([{{answer_columns}}], lambda answer: answer IS NOT DISTINCT FROM 'Sim')
           ) AS held,
           count(*) AS n
    FROM survey_curated
    GROUP BY ALL
), subsets AS (
    SELECT held, n, []::VARCHAR[] AS items FROM baskets
    UNION ALL
    SELECT held, n, list_append(items, item)
    FROM (SELECT *, unnest(held) AS item FROM subsets)
    WHERE item > coalesce(items[-1], '')
), support AS (
    SELECT items, sum(n)::BIGINT AS n, (SELECT count(*) FROM survey_curated) AS n_rows
    FROM subsets
    GROUP BY items
)
SELECT array_to_string(given.items, '+') AS antecedent, consequent, given.n AS n_antecedent,
       whole.n AS n_both, whole.n / given.n AS confidence, confidence / (added.n / whole.n_rows) AS lift
FROM (SELECT *, unnest(items) AS consequent FROM support WHERE len(items) > 1) whole
JOIN support given ON given.items = list_filter(whole.items, lambda item: item <> consequent)
JOIN support added ON added.items = [consequent]
WHERE 100 * whole.n >= whole.n_rows AND 2 * whole.n >= given.n
