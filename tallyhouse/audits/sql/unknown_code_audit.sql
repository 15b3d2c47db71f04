SELECT field_name, raw_value, count(*) AS n_rows, count(DISTINCT source_path) AS n_files,
       min(row_id) AS first_row_id
FROM ({{lost_values}})
GROUP BY ALL
