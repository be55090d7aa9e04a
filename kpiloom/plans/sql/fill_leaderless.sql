SELECT channel, level, branch_name, area_name,
       CASE WHEN level = 'team' THEN coalesce(dept_name, 'Leaderless Dept') ELSE dept_name END AS dept_name,
       CASE WHEN level = 'team' THEN coalesce(team_name, 'Leaderless Team') ELSE team_name END AS team_name,
       kpi, period_key, current_value, prior_value, processed_at
FROM kpi_store
