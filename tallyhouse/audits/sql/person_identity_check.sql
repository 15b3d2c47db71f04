WITH interviews AS (
    SELECT *, ano * 12 + mes - 12 * ({{age_in_years}})::BIGINT AS born
    FROM ({{decoded_raw}})
    WHERE person_id IS NOT NULL AND mes BETWEEN 1 AND 12
), persons AS (
    SELECT min([ano, mes]) AS cohort, count(DISTINCT sexo) AS sexes, max(born) - min(born) AS gap,
           count(DISTINCT uf_sigla) AS states, count(DISTINCT household_id) AS households
    FROM interviews
    GROUP BY person_id
)
SELECT cohort[1] AS ano, cohort[2] AS mes, count(*) AS n_persons,
       count(*) FILTER (sexes > 1) AS n_sex_conflicts,
       count(*) FILTER (gap > 12) AS n_age_conflicts,
       count(*) FILTER (states > 1) AS n_state_conflicts,
       count(*) FILTER (households > 1) AS n_household_conflicts
FROM persons
GROUP BY cohort
