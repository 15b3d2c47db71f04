-- The rows of "stored" after "batch" replaced the partitions that it has rows for.
SELECT * FROM batch
UNION ALL
SELECT * FROM stored s
WHERE NOT EXISTS (
    SELECT 1 FROM batch b
    WHERE b.ano = s.ano AND b.mes = s.mes AND b.uf_sigla IS NOT DISTINCT FROM s.uf_sigla
)
