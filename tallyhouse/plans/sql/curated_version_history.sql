WITH landed AS ({{decoded_raw}}),
revised AS (
    SELECT DISTINCT *, {{label_columns}} FROM (SELECT *, {{period_columns}} FROM survey_revisions)
    WHERE row_id IS NOT NULL AND ano IS NOT NULL AND mes IS NOT NULL
), versions AS (
    SELECT row_id, NULL AS revision_id, NULL AS revised_at, landed_at,
           struct_pack(ano, mes, uf_sigla, {{respondent_columns}}) AS content
    FROM landed
    UNION ALL
    SELECT row_id, revision_id, revised_at, NULL,
           struct_pack(ano, mes, uf_sigla, {{respondent_columns}})
    FROM revised
), changes AS (
    SELECT *, row_number() OVER in_turn AS turn,
           greatest(revised_at, max(landed_at) OVER in_turn) AS valid_from
    FROM versions
    WINDOW in_turn AS (
        PARTITION BY row_id ORDER BY revision_id IS NOT NULL, revised_at NULLS FIRST, revision_id
    )
    QUALIFY content IS DISTINCT FROM lag(content) OVER in_turn
)
SELECT row_id, (row_number() OVER in_turn)::INTEGER AS version_no, revision_id, valid_from,
       lead(valid_from) OVER in_turn AS valid_to, lead(turn) OVER in_turn IS NULL AS is_current,
       content.*
FROM changes
WINDOW in_turn AS (PARTITION BY row_id ORDER BY turn)
