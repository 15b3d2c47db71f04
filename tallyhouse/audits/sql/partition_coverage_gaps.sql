WITH states AS (
    SELECT {{state_label}} AS uf_sigla
    FROM (SELECT range::VARCHAR AS uf FROM range(100))
    WHERE uf_sigla IS NOT NULL
), counts AS (
    SELECT ano * 12 + mes - 1 AS month_no, uf_sigla, count(*) AS n
    FROM survey_curated JOIN states USING (uf_sigla)
    WHERE ano BETWEEN 1 AND 9999 AND mes BETWEEN 1 AND 12
    GROUP BY ALL
), grid AS (
    SELECT month_no, uf_sigla, coalesce(n, 0) AS n
    FROM (SELECT unnest(generate_series(min(month_no), max(month_no))) AS month_no FROM counts)
    CROSS JOIN states
    LEFT JOIN counts USING (month_no, uf_sigla)
)
SELECT (month_no // 12)::INTEGER AS ano, (month_no % 12 + 1)::INTEGER AS mes, uf_sigla, n,
       median(n) OVER (PARTITION BY uf_sigla) AS median_n,
       CASE WHEN n = 0 THEN 'missing' WHEN n < median_n / 2 THEN 'thin' ELSE 'ok' END AS status
FROM grid
