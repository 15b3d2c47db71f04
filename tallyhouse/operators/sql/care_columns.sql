procurou_atendimento, atendimento_sus_hospital, atendimento_priv_hospital, internacao, sedado_entubado
