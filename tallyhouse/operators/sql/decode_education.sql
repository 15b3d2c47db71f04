SELECT row_id, escolaridade FROM ({{labelled_raw}})
