SELECT row_id, person_id,
       CASE WHEN person_id IS NULL THEN 0 ELSE count(*) OVER interviews - 1 END AS n_dropped,
       ano, mes, uf_sigla, {{respondent_columns}}
FROM ({{decoded_raw}})
WINDOW interviews AS (PARTITION BY person_id, ano, mes)
QUALIFY person_id IS NULL OR row_number() OVER (interviews ORDER BY landed_at DESC, row_id DESC) = 1
