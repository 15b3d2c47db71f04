SELECT row_id, a002, {{age_in_years}} AS age FROM survey_raw
