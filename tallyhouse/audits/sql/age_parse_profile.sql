SELECT a002, {{age_in_years}} AS age, {{age_label}} AS faixa_idade, n
FROM (SELECT a002, count(*) AS n FROM survey_raw GROUP BY ALL)
