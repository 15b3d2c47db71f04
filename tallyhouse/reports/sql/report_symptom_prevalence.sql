SELECT ano, mes, symptom, {{answer_rate}}
FROM survey_curated UNPIVOT INCLUDE NULLS (answer FOR symptom IN ({{symptom_columns}}))
GROUP BY ano, mes, symptom
