SELECT ano, mes, escolaridade, benefits, count(*) AS n,
       n / sum(n) OVER (PARTITION BY ano, mes, escolaridade) AS share
FROM (
    SELECT *, CASE
        WHEN len(list_filter([{{benefit_columns}}], lambda a: a IN ('Sim', 'Não'))) < 3 THEN 'unknown'
        WHEN 'Sim' NOT IN ({{benefit_columns}}) THEN 'none'
        ELSE concat_ws('+',
            CASE auxilio_emergencial WHEN 'Sim' THEN 'auxilio_emergencial' END,
            CASE seguro_desemprego WHEN 'Sim' THEN 'seguro_desemprego' END,
            CASE bolsa_familia WHEN 'Sim' THEN 'bolsa_familia' END)
        END AS benefits
    FROM survey_curated
)
GROUP BY ano, mes, escolaridade, benefits
