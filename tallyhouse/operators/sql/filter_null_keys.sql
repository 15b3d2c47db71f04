SELECT * FROM ({{path_period_extract}}) WHERE ano IS NULL OR mes IS NULL
