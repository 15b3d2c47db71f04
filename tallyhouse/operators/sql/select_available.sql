SELECT row_id, source_path, {{wanted_fields}} FROM survey_revisions
