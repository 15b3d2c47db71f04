count(*) FILTER (answer = 'Sim') AS n_yes,
count(*) FILTER (answer IN ('Sim', 'Não')) AS n_valid,
n_yes / nullif(n_valid, 0) AS rate
