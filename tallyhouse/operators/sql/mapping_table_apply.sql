WITH entries AS (
    SELECT codebook, raw_code, min(label_text) AS label_text
    FROM codebooks
    GROUP BY ALL
    HAVING count(DISTINCT label_text) = 1
), labelled AS (
    SELECT row_id, map(list(target_column), list(label_text)) AS v
    FROM ({{raw_text_values}})
    JOIN column_map USING (source_field)
    JOIN entries USING (codebook, raw_code)
    GROUP BY row_id
)
SELECT row_id,
       v['uf_sigla'] AS uf_sigla,
       v['situacao_domicilio'] AS situacao_domicilio,
       v['sexo'] AS sexo,
       v['escolaridade'] AS escolaridade,
       v['febre'] AS febre,
       v['tosse'] AS tosse,
       v['dificuldade_respirar'] AS dificuldade_respirar,
       v['perda_olfato_paladar'] AS perda_olfato_paladar,
       v['fadiga'] AS fadiga,
       v['procurou_atendimento'] AS procurou_atendimento,
       v['atendimento_sus_hospital'] AS atendimento_sus_hospital,
       v['atendimento_priv_hospital'] AS atendimento_priv_hospital,
       v['internacao'] AS internacao,
       v['sedado_entubado'] AS sedado_entubado,
       v['auxilio_emergencial'] AS auxilio_emergencial,
       v['seguro_desemprego'] AS seguro_desemprego,
       v['bolsa_familia'] AS bolsa_familia,
       v['regiao'] AS regiao,
       v['ocupacao'] AS ocupacao,
       v['plano_saude'] AS plano_saude
FROM survey_raw LEFT JOIN labelled USING (row_id)
