WITH shares AS (
    SELECT ano, mes, ano::BIGINT * 12 + mes AS month_no, column_name, answer,
           count(*) / sum(count(*)) OVER (PARTITION BY ano, mes, column_name) AS share
    FROM survey_curated
    UNPIVOT INCLUDE NULLS (answer FOR column_name IN (uf_sigla, {{respondent_columns}}))
    WHERE mes BETWEEN 1 AND 12
    GROUP BY ano, mes, column_name, answer
), compared AS (
    SELECT coalesce(a.month_no, b.month_no + 1) AS month_no,
           coalesce(a.column_name, b.column_name) AS column_name, a.share AS this, b.share AS previous
    FROM shares a
    FULL JOIN shares b ON a.month_no = b.month_no + 1 AND a.column_name = b.column_name
        AND a.answer IS NOT DISTINCT FROM b.answer
)
SELECT ano, mes, column_name, sum(abs(coalesce(this, 0) - coalesce(previous, 0))) / 2 AS distance,
       count(*) FILTER (previous IS NULL) AS n_new_values,
       count(*) FILTER (this IS NULL) AS n_lost_values
FROM compared JOIN (SELECT DISTINCT ano, mes, month_no FROM shares) USING (month_no)
WHERE month_no - 1 IN (SELECT month_no FROM shares)
GROUP BY ALL
