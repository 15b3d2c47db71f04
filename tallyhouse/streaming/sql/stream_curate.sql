SELECT row_id, ano, mes, uf_sigla, {{respondent_columns}} FROM ({{decoded_raw}})
