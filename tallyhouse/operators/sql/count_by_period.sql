SELECT ano, mes, count(*) AS n FROM survey_curated GROUP BY ALL
