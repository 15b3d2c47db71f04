-- Whether no text of a row is wider than its column in the database.
NOT coalesce(
    length(uf_sigla) > 2 OR length(faixa_idade) > 10 OR length(escolaridade) > 40
    OR greatest(length(sexo), length(febre), length(tosse), length(dificuldade_respirar),
                length(fadiga), length(internacao), length(sedado_entubado)) > 15
    OR greatest(length(situacao_domicilio), length(perda_olfato_paladar),
                length(auxilio_emergencial), length(seguro_desemprego), length(bolsa_familia)) > 20
    OR greatest(length(procurou_atendimento), length(atendimento_sus_hospital),
                length(atendimento_priv_hospital)) > 30,
    false
)
