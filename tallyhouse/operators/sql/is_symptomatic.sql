coalesce('Sim' IN ({{symptom_columns}}), false)
