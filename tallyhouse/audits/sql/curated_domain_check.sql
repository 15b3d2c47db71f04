WITH domains (column_names, width, allowed) AS (
    VALUES
        (['uf_sigla'], 2, string_split(
            'RO AC AM RR PA AP TO MA PI CE RN PB PE AL SE BA MG ES RJ SP PR SC RS MS MT GO DF', ' ')),
        (['situacao_domicilio'], 20, ['Urbano', 'Rural']),
        (['sexo'], 15, ['Masculino', 'Feminino']),
        (['escolaridade'], 40, ['Sem instrução', 'Fundamental incompleto', 'Fundamental completo',
            'Médio incompleto', 'Médio completo', 'Superior incompleto', 'Superior completo']),
        (['faixa_idade'], 10, ['0-14', '15-24', '25-39', '40-59', '60+']),
        (['febre', 'tosse', 'dificuldade_respirar', 'fadiga', 'internacao', 'sedado_entubado'],
            15, map_values({{replies}})),
        (['perda_olfato_paladar', 'auxilio_emergencial', 'seguro_desemprego', 'bolsa_familia'],
            20, map_values({{replies}})),
        (['procurou_atendimento', 'atendimento_sus_hospital', 'atendimento_priv_hospital'],
            30, map_values({{replies}}))
)
SELECT column_name, stray_value, count(*) AS n_rows, count(DISTINCT (ano, mes)) AS n_periods,
       length(stray_value) > width AS too_wide
FROM (FROM survey_curated UNPIVOT (stray_value FOR column_name IN (uf_sigla, {{respondent_columns}})))
JOIN (SELECT unnest(column_names) AS column_name, width, allowed FROM domains) USING (column_name)
WHERE NOT list_contains(allowed, stray_value)
GROUP BY ALL
