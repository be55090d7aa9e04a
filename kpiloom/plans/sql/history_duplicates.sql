SELECT month_key, agent_id, count(*) AS copies
FROM agent_history
GROUP BY month_key, agent_id, agent_type, branch_id, area_id, dept_name, team_name
HAVING count(*) >= 2
