WITH areas AS (
    SELECT ano, mes, symptom, psu_id, count(*) AS n, sum(weight) AS w,
           coalesce(sum(weight) FILTER (answer = 'Sim'), 0) AS y
    FROM (SELECT *, TRY_CAST(weight_text AS DECIMAL(18, 9)) AS weight FROM ({{decoded_raw}}))
    UNPIVOT (answer FOR symptom IN ({{symptom_columns}}))
    WHERE regexp_full_match(weight_text, '[0-9]{1,9}(\.[0-9]{1,9})?') AND weight > 0
        AND psu_id IS NOT NULL AND answer IN ('Sim', 'Não')
    GROUP BY ALL
), residuals AS (
    SELECT *, y::DOUBLE - w::DOUBLE * (sum(y) OVER estimate / sum(w) OVER estimate) AS e
    FROM areas
    WINDOW estimate AS (PARTITION BY ano, mes, symptom)
)
SELECT ano, mes, symptom, sum(n)::BIGINT AS n_valid, count(*) AS n_areas,
       sum(y)::DOUBLE AS weighted_yes, sum(y) / sum(w) AS rate,
       sqrt(n_areas / nullif(n_areas - 1, 0) * sum(e * e)) / sum(w) AS std_error
FROM residuals
GROUP BY ano, mes, symptom
