-- Each filled raw field that gives no label.
SELECT row_id, source_path, field_name, raw_value
FROM (
    SELECT row_id, source_path,
           unnest(regexp_extract_all('{{wanted_fields}}', '\w+')) AS field_name,
           unnest([{{wanted_fields}}]) AS raw_value,
           unnest([uf_sigla, {{respondent_columns}}]) AS label_text
    FROM ({{labelled_raw}})
)
WHERE raw_value <> '' AND label_text IS NULL
