SELECT benefit, answer, count(*) AS n,
       count(*) FILTER (atendimento_sus_hospital = 'Sim') AS n_public,
       n_public / nullif(count(*) FILTER (atendimento_sus_hospital IN ('Sim', 'Não')), 0) AS public_rate,
       count(*) FILTER (atendimento_priv_hospital = 'Sim') AS n_private,
       n_private / nullif(count(*) FILTER (atendimento_priv_hospital IN ('Sim', 'Não')), 0) AS private_rate,
       count(*) FILTER (internacao = 'Sim') AS n_admitted,
       n_admitted / nullif(count(*) FILTER (internacao IN ('Sim', 'Não')), 0) AS admitted_rate
FROM survey_curated UNPIVOT INCLUDE NULLS (answer FOR benefit IN ({{benefit_columns}}))
GROUP BY benefit, answer
