SELECT *,
       NULL::TIMESTAMPTZ AS landed_at,
       NULL::BIGINT AS person_id, NULL::BIGINT AS household_id, NULL::BIGINT AS psu_id,
       NULL::VARCHAR AS weight_text, NULL::VARCHAR AS c007, NULL::VARCHAR AS remarks
FROM survey_revisions
