WITH every_code AS (
    SELECT code, code AS uf, code AS v1022, code AS a003, code AS a005, NULL::VARCHAR AS a002,
           code AS b0011, code AS b0012, code AS b0014, code AS b00111, code AS b0019,
           code AS b002, code AS b0043, code AS b0046, code AS b005, code AS b006,
           code AS d0051, code AS d0061, code AS d0031
    FROM (SELECT range::VARCHAR AS code FROM range(100))
), listed AS (
    SELECT code, unnest(range(18)) AS field_no, unnest([uf_sigla, {{respondent_columns}}]) AS label_text
    FROM (SELECT code, {{label_columns}} FROM every_code)
), typed AS (
    SELECT row_id, ano, mes, unnest(range(18)) AS field_no,
           trim(unnest([{{wanted_fields}}]), ' ') AS raw_value,
           unnest([uf_sigla, {{respondent_columns}}]) AS exact_label
    FROM ({{decoded_raw}})
), repaired AS (
    SELECT row_id, ano, mes,
           count(coalesce(c.label_text, l.label_text)) FILTER (exact_label IS NULL) AS n_repaired,
           list(coalesce(exact_label, c.label_text, l.label_text) ORDER BY t.field_no) AS v
    FROM typed t
    LEFT JOIN listed c ON c.field_no = t.field_no
        AND c.code = regexp_extract(raw_value, '^0*([1-9][0-9]*)(\.0+)?$', 1)
    LEFT JOIN listed l ON l.field_no = t.field_no AND lower(l.label_text) = lower(raw_value)
    GROUP BY ALL
)
SELECT row_id, n_repaired::INTEGER AS n_repaired, ano, mes,
       v[1] AS uf_sigla, v[2] AS situacao_domicilio, v[3] AS sexo, v[4] AS escolaridade,
       v[5] AS faixa_idade, v[6] AS febre, v[7] AS tosse, v[8] AS dificuldade_respirar,
       v[9] AS perda_olfato_paladar, v[10] AS fadiga, v[11] AS procurou_atendimento,
       v[12] AS atendimento_sus_hospital, v[13] AS atendimento_priv_hospital, v[14] AS internacao,
       v[15] AS sedado_entubado, v[16] AS auxilio_emergencial, v[17] AS seguro_desemprego,
       v[18] AS bolsa_familia
FROM repaired
