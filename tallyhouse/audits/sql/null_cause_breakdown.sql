WITH {{delivery_tables}},
line_labels AS (
    SELECT line_id, upper(unnest(regexp_extract_all('{{wanted_fields}}', '\w+'))) AS field_name,
           unnest([uf_sigla, {{respondent_columns}}]) AS label_text
    FROM labelled_lines
)
SELECT delivery_id, field_name,
       count(*) FILTER (field_at IS NULL) AS n_absent,
       count(*) FILTER (field_at IS NOT NULL AND raw_value IS NULL) AS n_cut,
       count(*) FILTER (raw_value = '') AS n_empty,
       count(*) FILTER (raw_value <> '' AND label_text IS NULL) AS n_unknown,
       count(label_text) AS n_labelled
FROM wanted_values JOIN line_labels USING (line_id, field_name) JOIN runs USING (delivery_id)
WHERE headed
GROUP BY ALL
