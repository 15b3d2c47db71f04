-- The labelled raw rows that have a period.
SELECT * FROM ({{labelled_raw}}) WHERE ano IS NOT NULL AND mes IS NOT NULL
