-- The star's facts with their profiles. The ids are free, so they are left out.
SELECT ano, mes, uf_sigla, situacao_domicilio, sexo, escolaridade, faixa_idade, {{headline_counts}}
FROM survey_curated
GROUP BY ALL
