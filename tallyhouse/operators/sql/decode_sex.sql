SELECT row_id, sexo FROM ({{labelled_raw}})
