SELECT ano, mes, question,
       count(*) FILTER (is_before AND answer = 'Sim') AS yes_before,
       count(*) FILTER (is_before AND answer IN ('Sim', 'Não')) AS valid_before,
       count(*) FILTER (NOT is_before AND answer = 'Sim') AS yes_after,
       count(*) FILTER (NOT is_before AND answer IN ('Sim', 'Não')) AS valid_after,
       yes_after / nullif(valid_after, 0) - yes_before / nullif(valid_before, 0) AS rate_change
FROM (
    SELECT ano, mes, true AS is_before, {{answer_columns}} FROM ({{decoded_raw}})
    UNION ALL
    SELECT ano, mes, false, {{answer_columns}} FROM ({{revised_rows}})
)
UNPIVOT INCLUDE NULLS (answer FOR question IN ({{answer_columns}}))
GROUP BY ano, mes, question
