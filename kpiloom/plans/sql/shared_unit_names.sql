WITH k AS (SELECT DISTINCT trim(channel, ' ') AS channel, branch_id, area_id, dept_leader_id, team_leader_id
           FROM premium_bookings WHERE trim(channel, ' ') IN ('YX', 'SZ')),
d AS (SELECT agent_id, count(*) AS n, max(agent_name) AS name FROM agent_directory GROUP BY agent_id),
named AS (
  SELECT k.*, CASE WHEN dd.n > 1 THEN error('ambiguous leader') ELSE trim(dd.name, ' ') || ' Dept' END AS dept_name,
         CASE WHEN dt.n > 1 THEN error('ambiguous leader') ELSE trim(dt.name, ' ') || ' Team' END AS team_name
  FROM k LEFT JOIN d dd ON dd.agent_id = k.dept_leader_id LEFT JOIN d dt ON dt.agent_id = k.team_leader_id)
SELECT 'dept' AS level, channel, branch_id, area_id, dept_name, CAST(NULL AS VARCHAR) AS team_name,
       list_sort(list(DISTINCT dept_leader_id)) AS leaders
FROM named WHERE dept_name IS NOT NULL AND dept_leader_id IS NOT NULL
GROUP BY channel, branch_id, area_id, dept_name HAVING count(DISTINCT dept_leader_id) >= 2
UNION ALL
SELECT 'team', channel, branch_id, area_id, dept_name, team_name, list_sort(list(DISTINCT team_leader_id))
FROM named WHERE team_name IS NOT NULL AND team_leader_id IS NOT NULL
GROUP BY channel, branch_id, area_id, dept_name, team_name HAVING count(DISTINCT team_leader_id) >= 2
