WITH batch AS ({{decoded_raw}}),
counts AS (
    SELECT ano, mes, uf_sigla, count(*) FILTER (is_old) AS n_old, count(*) FILTER (NOT is_old) AS n_new
    FROM (
        SELECT ano, mes, nullif(uf_sigla, '') AS uf_sigla, true AS is_old FROM survey_curated
        UNION ALL
        SELECT ano, mes, uf_sigla, false FROM batch
    )
    GROUP BY ALL
)
SELECT *, CASE WHEN n_new > 0 THEN n_new ELSE n_old END AS n_after,
       CASE WHEN n_old = 0 THEN 'added'
            WHEN n_new > 0 THEN 'replaced'
            WHEN EXISTS (SELECT 1 FROM batch b WHERE b.ano = c.ano AND b.mes = c.mes) THEN 'stale'
            ELSE 'untouched' END AS effect
FROM counts c
