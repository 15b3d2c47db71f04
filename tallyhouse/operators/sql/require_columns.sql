WITH sizes AS (
    SELECT 'survey_raw' AS table_name, count(*) AS n_rows FROM survey_raw
    UNION ALL SELECT 'survey_curated', count(*) FROM survey_curated
    UNION ALL SELECT 'survey_serving', count(*) FROM survey_serving
), layouts AS (
    SELECT table_name, list(column_name ORDER BY ordinal_position) AS names
    FROM information_schema.columns GROUP BY ALL
)
SELECT sizes.*, list_filter(wanted.names, lambda name: name NOT IN own.names) AS missing_columns
FROM sizes JOIN layouts own USING (table_name), layouts wanted
WHERE wanted.table_name = 'survey_curated'
