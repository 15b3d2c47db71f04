-- The 18 text columns of a curated row, from the raw fields.
{{state_label}} AS uf_sigla,
MAP {'1': 'Urbano', '2': 'Rural'}[v1022] AS situacao_domicilio,
MAP {'1': 'Masculino', '2': 'Feminino'}[a003] AS sexo,
MAP {
    '1': 'Sem instrução', '2': 'Fundamental incompleto', '3': 'Fundamental completo',
    '4': 'Médio incompleto', '5': 'Médio completo', '6': 'Superior incompleto',
    '7': 'Superior completo'
}[a005] AS escolaridade,
{{age_label}} AS faixa_idade,
{{replies}}[b0011] AS febre,
{{replies}}[b0012] AS tosse,
{{replies}}[b0014] AS dificuldade_respirar,
{{replies}}[b00111] AS perda_olfato_paladar,
{{replies}}[b0019] AS fadiga,
{{replies}}[b002] AS procurou_atendimento,
{{replies}}[b0043] AS atendimento_sus_hospital,
{{replies}}[b0046] AS atendimento_priv_hospital,
{{replies}}[b005] AS internacao,
{{replies}}[b006] AS sedado_entubado,
{{replies}}[d0051] AS auxilio_emergencial,
{{replies}}[d0061] AS seguro_desemprego,
{{replies}}[d0031] AS bolsa_familia
