WITH sizes AS (
    SELECT delivered_at, delivery_id, ano, mes, uf_sigla, count(*) AS n_rows
    FROM ({{accepted_lines}})
    GROUP BY ALL
)
SELECT delivery_id, ano, mes, uf_sigla, n_rows,
       lead(delivery_id) OVER latest_first AS replaces,
       coalesce(lead(n_rows) OVER latest_first, 0) AS n_replaced,
       row_number() OVER latest_first = 1 AS is_final
FROM sizes
WINDOW latest_first AS (PARTITION BY ano, mes, uf_sigla ORDER BY delivered_at DESC, delivery_id DESC)
