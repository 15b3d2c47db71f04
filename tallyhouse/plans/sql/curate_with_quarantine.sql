WITH faults AS (
    SELECT row_id, field_name AS reason FROM ({{lost_values}})
    UNION ALL
    SELECT row_id, 'source_path' FROM ({{filter_null_keys}})
)
SELECT row_id, 'curated' AS destination, []::VARCHAR[] AS reasons,
       ano, mes, uf_sigla, {{respondent_columns}}
FROM ({{decoded_raw}})
WHERE row_id NOT IN (SELECT row_id FROM faults)
UNION ALL BY NAME
SELECT row_id, 'quarantine' AS destination, list(reason ORDER BY reason) AS reasons
FROM faults
GROUP BY row_id
