SELECT row_id, uf_sigla FROM ({{labelled_raw}})
