SELECT row_id, source_path, {{period_columns}} FROM survey_raw
