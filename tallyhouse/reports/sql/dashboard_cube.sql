SELECT ano, mes,
       grouping(uf_sigla, situacao_domicilio, sexo, escolaridade, faixa_idade)::INTEGER AS rolled_up,
       uf_sigla, situacao_domicilio, sexo, escolaridade, faixa_idade, {{headline_counts}}
FROM survey_curated
GROUP BY ano, mes, CUBE (uf_sigla, situacao_domicilio, sexo, escolaridade, faixa_idade)
