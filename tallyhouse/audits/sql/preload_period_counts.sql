SELECT (row_number() OVER (ORDER BY ano, mes))::INTEGER AS place, ano, mes, n,
       (sum(n) OVER ())::BIGINT AS n_total
FROM ({{count_by_period}})
QUALIFY place <= 50
