SELECT channel, level, branch_name, area_name, dept_name, team_name, kpi, period_key, current_value, prior_value,
       processed_at, count(*) AS copies
FROM kpi_store GROUP BY ALL HAVING count(*) >= 2
