-- The latest acceptable revision of each row, labelled.
SELECT *, {{label_columns}}
FROM (SELECT *, {{period_columns}} FROM survey_revisions)
WHERE row_id IS NOT NULL AND ano IS NOT NULL AND mes IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY row_id ORDER BY revised_at DESC NULLS LAST, revision_id DESC
) = 1
