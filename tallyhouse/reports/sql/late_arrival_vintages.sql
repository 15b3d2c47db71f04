SELECT ano, mes, landed_on, n_new, (sum(n_new) OVER so_far)::BIGINT AS n_known,
       sum(n_ill) OVER so_far / n_known AS share_known,
       n_known / sum(n_new) OVER (PARTITION BY ano, mes) AS completeness
FROM (
    SELECT ano, mes, make_timestamp(epoch_us(landed_at))::DATE AS landed_on, count(*) AS n_new,
           count(*) FILTER ({{is_symptomatic}}) AS n_ill
    FROM ({{decoded_raw}})
    GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY ano, mes ORDER BY landed_on)
