MAP {'1': 'Sim', '2': 'Não', '3': 'Não sabe', '9': 'Ignorado'}
