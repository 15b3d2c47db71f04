SELECT * REPLACE (nullif(uf_sigla, '') AS uf_sigla) FROM survey_curated
