febre, tosse, dificuldade_respirar, perda_olfato_paladar, fadiga
