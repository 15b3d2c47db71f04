SELECT uf_sigla, situacao_domicilio, sector, count(*) AS n,
       n / sum(n) OVER (PARTITION BY uf_sigla, situacao_domicilio) AS share,
       count(*) FILTER (internacao = 'Sim') AS n_admitted,
       n_admitted / nullif(count(*) FILTER (internacao IN ('Sim', 'Não')), 0) AS admitted_rate
FROM (
    SELECT *, CASE atendimento_sus_hospital || '/' || atendimento_priv_hospital
                  WHEN 'Sim/Sim' THEN 'both' WHEN 'Sim/Não' THEN 'public'
                  WHEN 'Não/Sim' THEN 'private' WHEN 'Não/Não' THEN 'neither'
                  ELSE 'unknown' END AS sector
    FROM survey_curated
    WHERE procurou_atendimento = 'Sim'
)
GROUP BY uf_sigla, situacao_domicilio, sector
