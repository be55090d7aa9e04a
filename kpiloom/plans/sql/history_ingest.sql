SELECT DISTINCT ON (month_key, agent_id) month_key, agent_id, rtrim(agent_type, ' ') AS agent_type,
       branch_id, area_id, rtrim(dept_name, ' ') AS dept_name, rtrim(team_name, ' ') AS team_name
FROM agent_history
