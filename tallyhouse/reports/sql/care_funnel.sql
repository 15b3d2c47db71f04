WITH reached AS (
    SELECT faixa_idade, sexo,
           CASE WHEN NOT {{is_symptomatic}} THEN 1
                WHEN procurou_atendimento IS DISTINCT FROM 'Sim' THEN 2
                WHEN atendimento_sus_hospital IS DISTINCT FROM 'Sim'
                     AND atendimento_priv_hospital IS DISTINCT FROM 'Sim' THEN 3
                WHEN internacao IS DISTINCT FROM 'Sim' THEN 4
                WHEN sedado_entubado IS DISTINCT FROM 'Sim' THEN 5
                ELSE 6 END AS last_stage
    FROM survey_curated
)
SELECT faixa_idade, sexo, stage, count(*) FILTER (last_stage >= stage) AS n,
       n / nullif(lag(n) OVER (PARTITION BY faixa_idade, sexo ORDER BY stage), 0) AS conversion
FROM reached, (SELECT range::INTEGER AS stage FROM range(1, 7))
GROUP BY faixa_idade, sexo, stage
