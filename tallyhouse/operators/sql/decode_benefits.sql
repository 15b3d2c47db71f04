SELECT row_id, {{benefit_columns}} FROM ({{labelled_raw}})
