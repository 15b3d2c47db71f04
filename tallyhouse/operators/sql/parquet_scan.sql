SELECT * FROM survey_curated
