WITH {{delivery_tables}},
findings AS (
    SELECT r.*,
           (SELECT count(DISTINCT source_path) FROM raw_lines WHERE delivery_id = r.delivery_id) AS n_files,
           (SELECT count(*) FROM filled WHERE delivery_id = r.delivery_id AND NOT is_header) AS n_data,
           (SELECT count(*) FROM filled
            WHERE delivery_id = r.delivery_id AND NOT is_header AND ano + mes IS NULL) AS n_no_period,
           (SELECT coalesce(max(len(fields)), 0) FROM filled
            WHERE delivery_id = r.delivery_id AND is_first) AS width
    FROM runs r
), missing AS (
    SELECT delivery_id, list(field_name ORDER BY field_name) AS names
    FROM (
        SELECT delivery_id, field_name FROM in_headers WHERE found_at IS NULL
        UNION
        SELECT delivery_id, field_name FROM in_maps WHERE NOT is_mapped
    )
    GROUP BY ALL
), bad AS (
    SELECT delivery_id, list(field_name ORDER BY field_name) AS names
    FROM in_maps JOIN findings USING (delivery_id)
    WHERE is_mapped AND coalesce(mapped_at, 0) NOT BETWEEN 1 AND width
    GROUP BY ALL
)
SELECT delivery_id, n_files, n_data, n_no_period,
       coalesce(missing.names, []) AS missing_fields, coalesce(bad.names, []) AS bad_positions,
       CASE WHEN is_strict AND missing.names IS NOT NULL THEN 'missing_fields'
            WHEN bad.names IS NOT NULL THEN 'bad_positions'
            WHEN n_data = 0 OR (NOT headed AND len(missing.names) = 18) THEN 'empty'
            WHEN n_no_period > 0 THEN 'no_period'
            ELSE 'accepted' END AS verdict
FROM findings LEFT JOIN missing USING (delivery_id) LEFT JOIN bad USING (delivery_id)
