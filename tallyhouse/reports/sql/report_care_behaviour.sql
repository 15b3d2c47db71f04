SELECT faixa_idade, question, {{answer_rate}}
FROM (SELECT * FROM survey_curated WHERE {{is_symptomatic}})
UNPIVOT INCLUDE NULLS (answer FOR question IN ({{care_columns}}))
GROUP BY faixa_idade, question
