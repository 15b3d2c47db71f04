WITH statuses AS (
    SELECT person_id, ano, mes,
           CASE WHEN bool_or(b005 = '1') THEN 'admitted' WHEN bool_or(b002 = '1') THEN 'care'
                WHEN bool_or({{is_symptomatic}}) THEN 'symptomatic' ELSE 'none' END AS status
    FROM ({{decoded_raw}})
    WHERE person_id IS NOT NULL AND mes BETWEEN 1 AND 12
    GROUP BY ALL
)
SELECT a.ano, a.mes, a.status AS from_status, coalesce(b.status, 'absent') AS to_status, count(*) AS n,
       n / sum(n) OVER (PARTITION BY a.ano, a.mes, a.status) AS share
FROM statuses a
LEFT JOIN statuses b ON b.person_id = a.person_id AND b.ano * 12 + b.mes = a.ano * 12 + a.mes + 1
GROUP BY a.ano, a.mes, a.status, b.status
