WITH sides AS (
    SELECT 'before' AS side, row_id, ano::VARCHAR AS ano, mes::VARCHAR AS mes, uf_sigla,
           {{respondent_columns}}
    FROM ({{decoded_raw}})
    UNION ALL
    SELECT 'after', row_id, ano::VARCHAR, mes::VARCHAR, uf_sigla, {{respondent_columns}}
    FROM ({{winning_revisions}})
), cells AS (
    FROM sides
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (ano, mes, uf_sigla, {{respondent_columns}}))
)
SELECT column_name,
       count(*) FILTER (b.value IS NOT DISTINCT FROM a.value) AS n_unchanged,
       count(*) FILTER (b.value <> a.value) AS n_changed,
       count(*) FILTER (b.value IS NULL AND a.value IS NOT NULL) AS n_filled,
       count(*) FILTER (b.value IS NOT NULL AND a.value IS NULL) AS n_blanked
FROM cells b
JOIN cells a USING (row_id, column_name)
WHERE b.side = 'before' AND a.side = 'after'
GROUP BY column_name
