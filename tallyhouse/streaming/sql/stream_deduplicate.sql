SELECT DISTINCT * FROM survey_revisions
