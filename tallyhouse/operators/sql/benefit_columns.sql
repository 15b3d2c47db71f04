auxilio_emergencial, seguro_desemprego, bolsa_familia
