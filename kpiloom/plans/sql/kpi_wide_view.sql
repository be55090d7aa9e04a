SELECT channel, level, branch_name, area_name, dept_name, team_name, period_key,
       CAST(sum(current_value) FILTER (WHERE kpi = 'gross_premium') AS DECIMAL(38,4)) AS gross_premium_cur,
       CAST(sum(prior_value) FILTER (WHERE kpi = 'gross_premium') AS DECIMAL(38,4)) AS gross_premium_prior,
       CAST(sum(current_value) FILTER (WHERE kpi = 'standard_premium') AS DECIMAL(38,4)) AS standard_premium_cur,
       CAST(sum(prior_value) FILTER (WHERE kpi = 'standard_premium') AS DECIMAL(38,4)) AS standard_premium_prior,
       CAST(sum(current_value) FILTER (WHERE kpi = 'active_agents') AS DECIMAL(38,4)) AS active_agents_cur,
       CAST(sum(prior_value) FILTER (WHERE kpi = 'active_agents') AS DECIMAL(38,4)) AS active_agents_prior,
       CAST(sum(current_value) FILTER (WHERE kpi = 'agents_10k') AS DECIMAL(38,4)) AS agents_10k_cur,
       CAST(sum(prior_value) FILTER (WHERE kpi = 'agents_10k') AS DECIMAL(38,4)) AS agents_10k_prior,
       CAST(sum(current_value) FILTER (WHERE kpi = 'opening_headcount') AS DECIMAL(38,4)) AS opening_headcount_cur,
       CAST(sum(prior_value) FILTER (WHERE kpi = 'opening_headcount') AS DECIMAL(38,4)) AS opening_headcount_prior,
       CAST(sum(current_value) FILTER (WHERE kpi = 'supervisors') AS DECIMAL(38,4)) AS supervisors_cur,
       CAST(sum(prior_value) FILTER (WHERE kpi = 'supervisors') AS DECIMAL(38,4)) AS supervisors_prior
FROM kpi_store GROUP BY channel, level, branch_name, area_name, dept_name, team_name, period_key
