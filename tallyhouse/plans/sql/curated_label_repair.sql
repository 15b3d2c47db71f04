WITH books (column_names, codes, labels) AS (
    VALUES
        (['uf_sigla'],
            '11 12 13 14 15 16 17 21 22 23 24 25 26 27 28 29 31 32 33 35 41 42 43 50 51 52 53',
            'RO,AC,AM,RR,PA,AP,TO,MA,PI,CE,RN,PB,PE,AL,SE,BA,MG,ES,RJ,SP,PR,SC,RS,MS,MT,GO,DF'),
        (['situacao_domicilio'], '1 2', 'Urbano,Rural'),
        (['sexo'], '1 2', 'Masculino,Feminino'),
        (['escolaridade'], '1 2 3 4 5 6 7',
            'Sem instrução,Fundamental incompleto,Fundamental completo,Médio incompleto,'
            || 'Médio completo,Superior incompleto,Superior completo'),
        (['faixa_idade'], NULL, '0-14,15-24,25-39,40-59,60+'),
        (regexp_extract_all('{{answer_columns}}', '[a-z_]+'), '1 2 3 9',
            'Sim,Não,Não sabe,Ignorado')
), entries AS (
    SELECT column_name, unnest(string_split(codes, ' ')) AS code,
           unnest(string_split(labels, ',')) AS label
    FROM (SELECT unnest(column_names) AS column_name, codes, labels FROM books)
), cells AS (
    FROM (SELECT row_number() OVER () AS row_no, * REPLACE (nullif(uf_sigla, '') AS uf_sigla)
          FROM survey_curated)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (uf_sigla, {{respondent_columns}}))
), repaired AS (
    SELECT row_no, ano, mes, c.column_name, coalesce(label, value) AS value
    FROM cells c
    LEFT JOIN entries e ON e.column_name = c.column_name
        AND nfc_normalize(lower(trim(value, ' '))) IN (code, lower(label))
)
SELECT ano, mes, uf_sigla, {{respondent_columns}}
FROM repaired
PIVOT (first(value) FOR column_name IN (uf_sigla, {{respondent_columns}}))
