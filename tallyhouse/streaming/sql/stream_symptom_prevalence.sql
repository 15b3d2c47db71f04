SELECT ano, mes, uf_sigla, symptom, count(*) AS n, {{answer_rate}}
FROM ({{decoded_raw}}) UNPIVOT INCLUDE NULLS (answer FOR symptom IN ({{symptom_columns}}))
GROUP BY ano, mes, uf_sigla, symptom
