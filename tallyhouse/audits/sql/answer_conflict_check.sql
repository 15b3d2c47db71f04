SELECT ano, mes, uf_sigla, rule_name, count(*) FILTER (checked) AS n_checked,
       count(*) FILTER (checked AND failed) AS n_failed
FROM survey_curated, LATERAL (
    VALUES
        ('care_without_symptom', procurou_atendimento = 'Sim',
         len(list_filter([{{symptom_columns}}], lambda answer: answer = 'Não')) = 5),
        ('hospital_without_care', 'Sim' IN (atendimento_sus_hospital, atendimento_priv_hospital),
         procurou_atendimento IS DISTINCT FROM 'Sim'),
        ('admitted_without_care', internacao = 'Sim', procurou_atendimento IS DISTINCT FROM 'Sim'),
        ('sedated_without_admission', sedado_entubado = 'Sim', internacao IS DISTINCT FROM 'Sim')
) rules (rule_name, checked, failed)
GROUP BY ALL
