{{count_by_period}} ORDER BY ano, mes LIMIT 50
