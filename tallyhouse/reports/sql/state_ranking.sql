WITH rates AS (
    SELECT ano, mes, symptom, uf_sigla, {{answer_rate}}, 1.96::DOUBLE AS z
    FROM survey_curated UNPIVOT (answer FOR symptom IN ({{symptom_columns}}))
    WHERE uf_sigla IS NOT NULL
    GROUP BY ano, mes, symptom, uf_sigla
), bounds AS (
    SELECT *, (n_yes + z * z / 2 - z * sqrt(n_yes * (n_valid - n_yes) / n_valid + z * z / 4))
              / (n_valid + z * z) AS lower_bound
    FROM rates
    WHERE n_yes > 0
)
SELECT ano, mes, symptom,
       (row_number() OVER (PARTITION BY ano, mes, symptom ORDER BY lower_bound DESC, uf_sigla))::INTEGER AS place,
       uf_sigla, n_yes, n_valid, lower_bound
FROM bounds
QUALIFY place <= 5
