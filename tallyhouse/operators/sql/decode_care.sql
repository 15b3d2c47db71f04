SELECT row_id, {{care_columns}} FROM ({{labelled_raw}})
