SELECT {{respondent_columns}}, ano, mes, uf_sigla FROM survey_curated
