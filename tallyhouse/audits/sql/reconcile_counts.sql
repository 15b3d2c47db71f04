SELECT coalesce(l.ano, r.ano) AS ano, coalesce(l.mes, r.mes) AS mes,
       coalesce(l.uf_sigla, r.uf_sigla) AS uf_sigla,
       coalesce(l.n, 0) AS left_n, coalesce(r.n, 0) AS right_n, left_n - right_n AS diff
FROM (SELECT ano, mes, uf_sigla, count(*) AS n FROM survey_curated GROUP BY ALL) l
FULL JOIN (SELECT ano, mes, uf_sigla, count(*) AS n FROM survey_serving GROUP BY ALL) r
    ON l.ano IS NOT DISTINCT FROM r.ano AND l.mes IS NOT DISTINCT FROM r.mes
    AND l.uf_sigla IS NOT DISTINCT FROM r.uf_sigla
