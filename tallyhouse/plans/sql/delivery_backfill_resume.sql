SELECT * EXCLUDE (delivered_at, headed, delivery_id)
FROM ({{accepted_lines}})
QUALIFY rank() OVER (PARTITION BY ano, mes, uf_sigla ORDER BY delivered_at DESC, delivery_id DESC) = 1
