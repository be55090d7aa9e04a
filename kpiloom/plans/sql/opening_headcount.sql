SELECT 'YX' AS channel, branch_id, area_id, dept_leader_id, team_leader_id, count(*) AS headcount
FROM agent_roster
WHERE trim(channel, ' ') = 'YX' AND hire_date <= DATE '2025-06-01'
  AND (leave_date IS NULL OR leave_date >= DATE '2025-06-01')
GROUP BY ALL
