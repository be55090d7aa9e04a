SELECT channel, level, branch_name, area_name, dept_name, team_name, kpi, period_key,
       current_value - prior_value AS change,
       CASE WHEN prior_value <> 0 THEN CAST(current_value - prior_value AS DOUBLE) / CAST(prior_value AS DOUBLE) END AS growth
FROM kpi_store
