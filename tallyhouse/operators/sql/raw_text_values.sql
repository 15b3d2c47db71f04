-- Each non-null text of each raw row, with the name of its column.
SELECT row_id, source_field, raw_code
FROM survey_raw
UNPIVOT (raw_code FOR source_field IN (source_path, {{wanted_fields}}, weight_text, c007, remarks))
