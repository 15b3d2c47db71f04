SELECT {{respondent_columns}}, count(*) AS n_estimate
FROM survey_curated
GROUP BY ALL
HAVING 500 * count(*) >= (SELECT count(*) FROM survey_curated)
