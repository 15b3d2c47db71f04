SELECT make_timestamp(epoch_us(landed_at))::DATE - days_back::INTEGER AS window_start,
       count(*) AS n_rows,
       count(*) FILTER (ano + mes IS NULL) AS n_no_period,
       count(*) FILTER (row_id IN (SELECT row_id FROM ({{lost_values}}))) AS n_unknown,
       n_no_period > 0 OR 5 * n_unknown > n_rows AS alert
FROM ({{labelled_raw}}), range(7) week (days_back)
GROUP BY window_start
