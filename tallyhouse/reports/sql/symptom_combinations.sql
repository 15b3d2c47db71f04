SELECT pattern, count(*) AS n, n / sum(n) OVER () AS share,
       avg(CASE procurou_atendimento WHEN 'Sim' THEN 1 WHEN 'Não' THEN 0 END) AS care_rate,
       avg(CASE internacao WHEN 'Sim' THEN 1 WHEN 'Não' THEN 0 END) AS admitted_rate
FROM (
    SELECT *, array_to_string(list_transform(
        [{{symptom_columns}}], lambda a: CASE a WHEN 'Sim' THEN 'S' WHEN 'Não' THEN 'N' ELSE '?' END
    ), '') AS pattern
    FROM survey_curated
)
GROUP BY pattern
