-- processed_at is the run stamp and left out.
SELECT 'ALL' AS channel, level, branch_name, area_name, dept_name, team_name, kpi, period_key,
       CAST(sum(coalesce(current_value, 0)) AS DECIMAL(28,4)) AS current_value,
       CAST(sum(coalesce(prior_value, 0)) AS DECIMAL(28,4)) AS prior_value
FROM kpi_store WHERE channel IN ('YX', 'SZ')
GROUP BY level, branch_name, area_name, dept_name, team_name, kpi, period_key
