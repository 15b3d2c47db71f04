SELECT row_id, {{symptom_columns}} FROM ({{labelled_raw}})
