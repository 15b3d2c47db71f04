SELECT row_id, ano, mes, person_id,
       CASE WHEN person_id IS NULL THEN 1 ELSE count(*) OVER copies END AS n_copies
FROM (SELECT *, {{period_columns}} FROM survey_raw)
WINDOW copies AS (
    PARTITION BY ano, mes, {{wanted_fields}}, person_id, household_id, psu_id, weight_text, c007, remarks
)
QUALIFY person_id IS NULL OR row_number() OVER (copies ORDER BY landed_at, row_id) = 1
