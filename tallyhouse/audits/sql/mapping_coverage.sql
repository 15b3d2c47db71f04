WITH listed AS (
    SELECT target_column, raw_code, count(DISTINCT label_text) AS n_labels
    FROM column_map JOIN codebooks USING (codebook)
    WHERE raw_code IS NOT NULL AND label_text IS NOT NULL
    GROUP BY ALL
), seen AS (
    SELECT target_column, raw_code, count(*) AS n_rows
    FROM column_map JOIN ({{raw_text_values}}) USING (source_field)
    GROUP BY ALL
)
SELECT target_column, raw_code, coalesce(n_rows, 0) AS n_rows, coalesce(n_labels, 0) AS n_labels,
       CASE WHEN listed.n_labels > 1 THEN 'conflict' WHEN listed.n_labels IS NULL THEN 'unlisted'
            WHEN seen.n_rows IS NULL THEN 'unused' ELSE 'mapped' END AS status
FROM listed FULL JOIN seen USING (target_column, raw_code)
