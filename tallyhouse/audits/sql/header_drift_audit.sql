WITH {{delivery_tables}},
usual AS (
    SELECT field_name, found_at AS usual_at
    FROM in_headers
    WHERE found_at IS NOT NULL
    GROUP BY field_name, found_at
    QUALIFY row_number() OVER (PARTITION BY field_name ORDER BY count(*) DESC, found_at) = 1
)
SELECT delivery_id, source_path, field_name, found_at, usual_at
FROM in_headers LEFT JOIN usual USING (field_name)
WHERE found_at IS NULL OR found_at <> usual_at
