SELECT faixa_idade, sexo, count(*) AS n, count(*) FILTER ({{is_symptomatic}}) AS n_symptomatic,
       n_symptomatic / n AS share
FROM survey_curated
GROUP BY faixa_idade, sexo
