WITH {{delivery_tables}},
year_fields AS (
    SELECT delivery_id, source_path, list_position(fields, 'Ano') AS year_at
    FROM filled
    WHERE is_header AND len(list_filter(fields, lambda name: name = 'Ano')) = 1
), stated AS (
    -- A year is read by the same rule as an age.
    SELECT delivery_id, source_path, ano, fields[year_at] AS a002, {{age_in_years}} AS stated_year
    FROM filled JOIN year_fields USING (delivery_id, source_path)
    WHERE NOT is_header AND ano IS NOT NULL AND mes IS NOT NULL
)
SELECT delivery_id, source_path, ano, stated_year, count(*) AS n_lines,
       (stated_year <> ano) IS TRUE AS contradicts_path
FROM stated
GROUP BY ALL
