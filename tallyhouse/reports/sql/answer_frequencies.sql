SELECT ano, mes, uf_sigla, column_name, answer, count(*) AS n,
       n / sum(n) OVER (PARTITION BY ano, mes, uf_sigla, column_name) AS share
FROM survey_curated UNPIVOT INCLUDE NULLS (answer FOR column_name IN ({{respondent_columns}}))
GROUP BY ano, mes, uf_sigla, column_name, answer
