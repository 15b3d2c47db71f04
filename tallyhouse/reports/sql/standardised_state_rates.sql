WITH weights AS (
    SELECT sexo, faixa_idade, sum(persons)::DOUBLE AS weight
    FROM population_totals
    WHERE persons > 0
    GROUP BY ALL
), strata AS (
    SELECT ano, mes, uf_sigla, sexo, faixa_idade, weight, count(*) AS n_rows,
           count(*) FILTER ({{is_symptomatic}}) AS n_ill
    FROM survey_curated JOIN weights USING (sexo, faixa_idade)
    GROUP BY ALL
)
SELECT ano, mes, uf_sigla, sum(n_rows)::BIGINT AS n, count(*) AS n_strata,
       sum(n_ill) / sum(n_rows) AS crude_share,
       sum(weight * n_ill / n_rows) / sum(weight) AS standard_share
FROM strata
GROUP BY ALL
