SELECT 'all' AS raw_rows, NOT EXISTS ({{filter_null_keys}}) AS passed
UNION ALL
SELECT 'dated', NOT EXISTS (SELECT 1 FROM ({{decoded_raw}}) WHERE ano IS NULL OR mes IS NULL)
