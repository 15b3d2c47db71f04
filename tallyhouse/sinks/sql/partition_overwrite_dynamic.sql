WITH batch AS ({{parquet_write_partitioned}}),
stored AS (
    SELECT ano, mes, nullif(uf_sigla, '') AS uf_sigla, {{respondent_columns}} FROM survey_serving
)
{{stored_after_batch}}
