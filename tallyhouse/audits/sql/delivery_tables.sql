-- Common table expressions that parse the deliveries: their runs, lines and wanted values.
wanted AS (
    SELECT upper(unnest(regexp_extract_all('{{wanted_fields}}', '\w+'))) AS field_name
), runs AS (
    SELECT delivery_id, delivered_at, coalesce(nullif(field_sep, ''), ',') AS sep,
           regexp_full_match(coalesce(has_header, ''), '(?i)(\s*true\s*)?') AS headed,
           regexp_full_match(coalesce(fail_on_missing, ''), '(?i)\s*true\s*') AS is_strict,
           CASE WHEN json_valid(index_map) THEN index_map ELSE '{}' END AS index_map
    FROM deliveries
), filled AS (
    SELECT delivery_id, source_path, line_id, line_no, {{period_columns}},
           row_number() OVER (PARTITION BY delivery_id, source_path ORDER BY line_no) = 1 AS is_first,
           headed AND is_first AS is_header,
           -- Every second piece between quotes is protected; the others' delimiters become marks.
           string_split(array_to_string(list_transform(
               string_split(line_text, '"'),
               lambda piece, i: CASE WHEN i % 2 = 1 THEN replace(piece, sep, chr(31)) ELSE piece END
           ), ''), chr(31)) AS fields
    FROM raw_lines JOIN runs USING (delivery_id)
    WHERE NOT regexp_full_match(line_text, '[ \t]*')
), in_headers AS (
    SELECT delivery_id, source_path, field_name,
           CASE WHEN len(list_filter(fields, lambda name: name = field_name)) = 1
                THEN list_position(fields, field_name) END AS found_at
    FROM filled, wanted
    WHERE is_header
), in_maps AS (
    SELECT delivery_id, field_name, list_contains(json_keys(index_map), field_name) AS is_mapped,
           TRY_CAST(regexp_extract(index_map ->> field_name, '^[0-9]+$') AS INTEGER) AS mapped_at
    FROM runs, wanted
    WHERE NOT headed
), wanted_values AS (
    SELECT delivery_id, line_id, ano, mes, field_name, coalesce(found_at, mapped_at) AS field_at,
           fields[field_at] AS raw_value
    FROM filled CROSS JOIN wanted
    LEFT JOIN in_headers USING (delivery_id, source_path, field_name)
    LEFT JOIN in_maps USING (delivery_id, field_name)
    WHERE NOT is_header
), labelled_lines AS (
    SELECT delivery_id, line_id, ano, mes, {{label_columns}}
    FROM (
        PIVOT (SELECT * REPLACE (lower(field_name) AS field_name) FROM wanted_values)
        ON field_name IN ({{wanted_fields}})
        USING any_value(raw_value)
        GROUP BY delivery_id, line_id, ano, mes
    )
)
