SELECT row_id, situacao_domicilio FROM ({{labelled_raw}})
