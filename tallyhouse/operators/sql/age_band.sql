SELECT row_id, faixa_idade FROM ({{labelled_raw}})
