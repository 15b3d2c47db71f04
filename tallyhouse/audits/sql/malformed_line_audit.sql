WITH {{delivery_tables}},
measured AS (
    SELECT l.delivery_id, l.source_path, l.line_no, is_header, len(fields) AS n,
           max(len(fields)) FILTER (is_first) OVER (PARTITION BY l.delivery_id, l.source_path) AS n_fields
    FROM raw_lines l JOIN runs USING (delivery_id) LEFT JOIN filled USING (line_id)
)
SELECT delivery_id, source_path, n_fields::INTEGER AS n_fields,
       count(*) FILTER (n IS NULL) AS n_blank,
       count(*) FILTER (NOT is_header) AS n_data,
       count(*) FILTER (n < n_fields) AS n_short,
       count(*) FILTER (n > n_fields) AS n_long,
       min(line_no) FILTER (n <> n_fields) AS first_bad_line
FROM measured
GROUP BY ALL
