SELECT count(*) AS n FROM survey_curated
