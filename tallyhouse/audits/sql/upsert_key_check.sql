SELECT row_id, count(*) AS n_rows, count(DISTINCT revision_id) AS n_revisions,
       count(DISTINCT row(ano, mes, {{wanted_fields}})) AS n_versions,
       CASE WHEN row_id IS NULL THEN 'null_key'
            WHEN n_versions > 1 THEN 'conflict' ELSE 'repeat' END AS problem
FROM (SELECT *, {{period_columns}} FROM survey_revisions)
GROUP BY row_id
HAVING row_id IS NULL OR count(*) > 1
