WITH months AS (
    SELECT uf_sigla, ano, mes, ano::BIGINT * 12 + mes AS month_no, count(*) AS n,
           count(*) FILTER ({{is_symptomatic}}) AS n_ill
    FROM survey_curated
    WHERE mes BETWEEN 1 AND 12
    GROUP BY ALL
)
SELECT a.uf_sigla, a.ano, a.mes, a.n, a.n_ill / a.n AS share,
       share - any_value(b.n_ill / b.n) FILTER (b.month_no = a.month_no - 1) AS share_change,
       sum(b.n_ill) / sum(b.n) AS share_3m,
       row_number() OVER (PARTITION BY a.uf_sigla ORDER BY share DESC, a.ano, a.mes) = 1 AS is_peak
FROM months a
JOIN months b ON a.uf_sigla IS NOT DISTINCT FROM b.uf_sigla AND a.month_no - b.month_no IN (0, 1, 2)
GROUP BY a.uf_sigla, a.ano, a.mes, a.n, a.n_ill
