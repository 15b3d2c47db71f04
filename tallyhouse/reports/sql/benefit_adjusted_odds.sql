WITH strata AS (
    SELECT benefit, outcome, uf_sigla, faixa_idade, sexo, count(*) AS t,
           count(*) FILTER (gets = 'Sim' AND has = 'Sim') AS a,
           count(*) FILTER (gets = 'Sim' AND has = 'Não') AS b,
           count(*) FILTER (gets = 'Não' AND has = 'Sim') AS c,
           count(*) FILTER (gets = 'Não' AND has = 'Não') AS d
    FROM (FROM survey_curated UNPIVOT (gets FOR benefit IN ({{benefit_columns}})))
    UNPIVOT (has FOR outcome IN (atendimento_sus_hospital, atendimento_priv_hospital, internacao))
    WHERE gets IN ('Sim', 'Não') AND has IN ('Sim', 'Não')
    GROUP BY ALL
)
SELECT benefit, outcome, coalesce(sum(t), 0)::BIGINT AS n,
       sum(a) * sum(d) / nullif(sum(b) * sum(c), 0) AS crude_odds_ratio,
       sum(a * d / t) / nullif(sum(b * c / t), 0) AS adjusted_odds_ratio
FROM unnest(regexp_extract_all('{{benefit_columns}}', '\w+')) benefits (benefit)
CROSS JOIN unnest(['atendimento_sus_hospital', 'atendimento_priv_hospital', 'internacao']) outcomes (outcome)
LEFT JOIN strata USING (benefit, outcome)
GROUP BY benefit, outcome
