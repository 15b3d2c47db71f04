-- The period columns of a row that has source_path.
TRY_CAST(regexp_extract(source_path, 'ano=([0-9]{4})', 1) AS INTEGER) AS ano,
TRY_CAST(regexp_extract(source_path, 'mes=([0-9]{1,2})', 1) AS INTEGER) AS mes
