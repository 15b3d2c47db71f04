count(*) AS n,
count(*) FILTER ({{is_symptomatic}}) AS n_symptomatic,
count(*) FILTER (procurou_atendimento = 'Sim') AS n_care,
count(*) FILTER (internacao = 'Sim') AS n_admitted
