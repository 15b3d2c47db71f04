-- Every value that the quantiles of ages and weights summarise.
SELECT ano, mes, uf_sigla, measure, value
FROM (
    SELECT ano, mes, uf_sigla, ({{age_in_years}})::DOUBLE AS age,
           CASE WHEN regexp_full_match(weight_text, '[0-9]{1,9}(\.[0-9]{1,9})?')
                THEN nullif(weight_text::DOUBLE, 0) END AS weight
    FROM ({{decoded_raw}})
)
UNPIVOT (value FOR measure IN (age, weight))
