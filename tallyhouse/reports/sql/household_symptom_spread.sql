SELECT ano, mes, least(members, 6)::INTEGER AS size_class, count(*) AS n_households,
       count(*) FILTER (ill > 0) AS n_affected, count(*) FILTER (ill > 1) AS n_multiple,
       sum(ill - 1) FILTER (ill > 0) / nullif(sum(members - 1) FILTER (ill > 0), 0) AS spread_rate
FROM (
    SELECT ano, mes, household_id, count(DISTINCT person_id) AS members,
           count(DISTINCT person_id) FILTER ({{is_symptomatic}}) AS ill
    FROM ({{decoded_raw}})
    WHERE household_id IS NOT NULL AND person_id IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
