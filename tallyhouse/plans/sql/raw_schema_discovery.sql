WITH filled AS (
    SELECT * FROM raw_lines WHERE NOT regexp_full_match(line_text, '[ \t]*')
), separators AS (
    SELECT delivery_id, source_path, field_sep
    FROM filled, (VALUES (',', 1), (';', 2), (chr(9), 3), ('|', 4)) choices(field_sep, preference)
    GROUP BY delivery_id, source_path, field_sep, preference
    QUALIFY row_number() OVER (
        PARTITION BY delivery_id, source_path
        ORDER BY count(*) FILTER (WHERE contains(line_text, field_sep)) DESC, preference
    ) = 1
), split AS (
    SELECT delivery_id, source_path, field_sep,
           row_number() OVER (PARTITION BY delivery_id, source_path ORDER BY line_no) = 1 AS is_first,
           count(*) OVER (PARTITION BY delivery_id, source_path) AS n_lines,
           list_transform(
               regexp_extract_all(line_text || field_sep, '(?s)("(?:[^"]|"")*"|.*?)[' || field_sep || ']', 1),
               lambda field: regexp_replace(field, '^"((?:[^"]|"")*)"$', '\1')
           ) AS fields
    FROM filled JOIN separators USING (delivery_id, source_path)
), typed AS (
    SELECT *, CASE WHEN field = '' THEN 'missing'
                   WHEN regexp_full_match(field, '[+-]?[0-9]+') THEN 'integer'
                   WHEN regexp_full_match(field, '[+-]?[0-9]*\.[0-9]+') THEN 'decimal'
                   ELSE 'text' END AS kind
    FROM (SELECT * EXCLUDE fields, unnest(fields) AS field, generate_subscripts(fields, 1) AS field_no FROM split)
), headed AS (
    SELECT *, bool_and(kind = 'text' OR NOT is_first) OVER (PARTITION BY delivery_id, source_path) AS has_header
    FROM typed
), counted AS (
    SELECT delivery_id, source_path, field_no, field_sep, has_header, n_lines,
           max(field) FILTER (WHERE is_first) AS first_field,
           count(*) FILTER (WHERE kind = 'integer') AS n_integer,
           count(*) FILTER (WHERE kind = 'decimal') AS n_decimal,
           count(*) FILTER (WHERE kind = 'text' AND NOT (is_first AND has_header)) AS n_text
    FROM headed
    GROUP BY ALL
    HAVING bool_or(is_first)
)
SELECT delivery_id, source_path, field_no::INTEGER AS field_no, field_sep, has_header,
       CASE WHEN has_header THEN first_field ELSE 'c' || field_no END AS field_name,
       CASE greatest(n_integer, n_decimal, n_text)
           WHEN 0 THEN NULL WHEN n_text THEN 'text' WHEN n_decimal THEN 'decimal' ELSE 'integer'
       END AS data_type,
       n_integer, n_decimal, n_text,
       n_lines - has_header::INTEGER - n_integer - n_decimal - n_text AS n_missing
FROM counted
