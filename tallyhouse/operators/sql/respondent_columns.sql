situacao_domicilio, sexo, escolaridade, faixa_idade, {{answer_columns}}
