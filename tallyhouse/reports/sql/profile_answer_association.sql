WITH levels AS (
    SELECT dimension, question, level, count(*) FILTER (answer = 'Sim') AS n_yes,
           count(*) FILTER (answer = 'Não') AS n_no
    FROM (FROM survey_curated UNPIVOT (answer FOR question IN ({{answer_columns}})))
    UNPIVOT (level FOR dimension IN (uf_sigla, situacao_domicilio, sexo, escolaridade, faixa_idade))
    WHERE answer IN ('Sim', 'Não')
    GROUP BY ALL
), expected AS (
    SELECT *, (n_yes + n_no) * sum(n_yes) OVER pair / sum(n_yes + n_no) OVER pair AS e_yes,
           (n_yes + n_no) * sum(n_no) OVER pair / sum(n_yes + n_no) OVER pair AS e_no
    FROM levels
    WINDOW pair AS (PARTITION BY dimension, question)
)
SELECT dimension, question, coalesce(sum(n_yes + n_no), 0)::BIGINT AS n, count(level) AS n_levels,
       CASE WHEN n_levels > 1 AND sum(n_yes) > 0 AND sum(n_no) > 0
            THEN sum((n_yes - e_yes) ^ 2 / e_yes + (n_no - e_no) ^ 2 / e_no) END AS chi_square,
       sqrt(chi_square / n) AS cramers_v
FROM unnest(['uf_sigla', 'situacao_domicilio', 'sexo', 'escolaridade', 'faixa_idade']) d (dimension)
CROSS JOIN unnest(regexp_extract_all('{{answer_columns}}', '\w+')) q (question)
LEFT JOIN expected USING (dimension, question)
GROUP BY dimension, question
