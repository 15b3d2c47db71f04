"""The monthly household questionnaire on symptoms, care and benefits."""

from tallyhouse.spec import Bands, Codebook, Field, Spec

YES = "Sim"
NO = "Não"

# The questionnaire's codes and their published labels. States use their official codes.
STATES = Codebook(
    {
        "11": "RO",
        "12": "AC",
        "13": "AM",
        "14": "RR",
        "15": "PA",
        "16": "AP",
        "17": "TO",
        "21": "MA",
        "22": "PI",
        "23": "CE",
        "24": "RN",
        "25": "PB",
        "26": "PE",
        "27": "AL",
        "28": "SE",
        "29": "BA",
        "31": "MG",
        "32": "ES",
        "33": "RJ",
        "35": "SP",
        "41": "PR",
        "42": "SC",
        "43": "RS",
        "50": "MS",
        "51": "MT",
        "52": "GO",
        "53": "DF",
    }
)
AREAS = Codebook({"1": "Urbano", "2": "Rural"})
SEXES = Codebook({"1": "Masculino", "2": "Feminino"})
EDUCATION_LEVELS = Codebook(
    {
        "1": "Sem instrução",
        "2": "Fundamental incompleto",
        "3": "Fundamental completo",
        "4": "Médio incompleto",
        "5": "Médio completo",
        "6": "Superior incompleto",
        "7": "Superior completo",
    }
)
ANSWER_CODES = Codebook({"1": YES, "2": NO, "3": "Não sabe", "9": "Ignorado"})
AGE_BANDS = Bands(
    edges=(15, 25, 40, 60), labels=("0-14", "15-24", "25-39", "40-59", "60+")
)

# Maps each raw field to its curated column, labels and database column width.
HOUSEHOLD = Spec(
    fields=(
        Field("uf", "uf_sigla", STATES, 2),
        Field("v1022", "situacao_domicilio", AREAS, 20),
        Field("a003", "sexo", SEXES, 15),
        Field("a005", "escolaridade", EDUCATION_LEVELS, 40),
        Field("a002", "faixa_idade", AGE_BANDS, 10),
        Field("b0011", "febre", ANSWER_CODES, 15),
        Field("b0012", "tosse", ANSWER_CODES, 15),
        Field("b0014", "dificuldade_respirar", ANSWER_CODES, 15),
        Field("b00111", "perda_olfato_paladar", ANSWER_CODES, 20),
        Field("b0019", "fadiga", ANSWER_CODES, 15),
        Field("b002", "procurou_atendimento", ANSWER_CODES, 30),
        Field("b0043", "atendimento_sus_hospital", ANSWER_CODES, 30),
        Field("b0046", "atendimento_priv_hospital", ANSWER_CODES, 30),
        Field("b005", "internacao", ANSWER_CODES, 15),
        Field("b006", "sedado_entubado", ANSWER_CODES, 15),
        Field("d0051", "auxilio_emergencial", ANSWER_CODES, 20),
        Field("d0061", "seguro_desemprego", ANSWER_CODES, 20),
        Field("d0031", "bolsa_familia", ANSWER_CODES, 20),
    ),
    period_patterns={"ano": "ano=([0-9]{4})", "mes": "mes=([0-9]{1,2})"},
    partition_by=("ano", "mes", "uf_sigla"),
)

# Header of the raw year field. Curation derives the year from the file path instead.
STATED_YEAR = "Ano"

STATE = "uf_sigla"
AREA = "situacao_domicilio"
SEX = "sexo"
EDUCATION = "escolaridade"
AGE_BAND = "faixa_idade"

SOUGHT_CARE = "procurou_atendimento"
PUBLIC_HOSPITAL = "atendimento_sus_hospital"
PRIVATE_HOSPITAL = "atendimento_priv_hospital"
ADMITTED = "internacao"
SEDATED = "sedado_entubado"

PERIOD = tuple(HOUSEHOLD.period)
PARTITION = HOUSEHOLD.partition_by
PROFILE = (AREA, SEX, EDUCATION, AGE_BAND)
DIMENSIONS = (STATE, *PROFILE)
SYMPTOMS = ("febre", "tosse", "dificuldade_respirar", "perda_olfato_paladar", "fadiga")
CARE = (SOUGHT_CARE, PUBLIC_HOSPITAL, PRIVATE_HOSPITAL, ADMITTED, SEDATED)
BENEFITS = ("auxilio_emergencial", "seguro_desemprego", "bolsa_familia")
ANSWERS = (*SYMPTOMS, *CARE, *BENEFITS)
