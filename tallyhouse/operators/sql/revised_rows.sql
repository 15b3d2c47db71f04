-- The decoded raw rows after each winning revision replaced or joined them.
WITH winners AS ({{winning_revisions}})
SELECT row_id, revision_id, ano, mes, uf_sigla, {{respondent_columns}} FROM winners
UNION ALL
SELECT row_id, NULL, ano, mes, uf_sigla, {{respondent_columns}}
FROM ({{decoded_raw}})
WHERE row_id NOT IN (SELECT row_id FROM winners)
