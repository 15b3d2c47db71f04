WITH weights AS (
    SELECT ano, mes, uf_sigla,
           CASE WHEN regexp_full_match(weight_text, '[0-9]{1,9}(\.[0-9]{1,9})?')
                THEN nullif(weight_text::DOUBLE, 0) END AS w
    FROM ({{decoded_raw}})
)
SELECT ano, mes, uf_sigla, count(*) AS n_rows, count(w) AS n_weighted,
       count(w) / (1 + var_pop(w) / avg(w) ^ 2) AS effective_n,
       1 + var_pop(w) / avg(w) ^ 2 AS design_effect,
       max(w) / sum(w) AS largest_share
FROM weights
GROUP BY ano, mes, uf_sigla
