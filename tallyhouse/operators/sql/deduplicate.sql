SELECT *, count(*) AS n_sent FROM survey_revisions GROUP BY ALL
