WITH batch AS (SELECT ano, mes, uf_sigla, {{respondent_columns}} FROM ({{decoded_raw}})),
stored AS ({{parquet_write_partitioned}})
{{stored_after_batch}}
