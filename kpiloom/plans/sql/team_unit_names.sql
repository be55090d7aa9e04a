WITH k AS (SELECT DISTINCT branch_id, area_id, dept_leader_id, team_leader_id
           FROM premium_bookings WHERE trim(channel, ' ') IN ('YX', 'SZ')),
d AS (SELECT agent_id, count(*) AS n, max(agent_name) AS name FROM agent_directory GROUP BY agent_id)
SELECT k.branch_id, k.area_id, k.dept_leader_id, k.team_leader_id,
       trim(b.branch_name, ' ') AS branch_name, trim(a.area_name, ' ') AS area_name,
       CASE WHEN dd.n > 1 THEN error('ambiguous leader') ELSE trim(dd.name, ' ') || ' Dept' END AS dept_name,
       CASE WHEN dt.n > 1 THEN error('ambiguous leader') ELSE trim(dt.name, ' ') || ' Team' END AS team_name
FROM k LEFT JOIN branch_names b ON b.branch_id = k.branch_id
LEFT JOIN area_names a ON a.area_id = k.area_id
LEFT JOIN d dd ON dd.agent_id = k.dept_leader_id
LEFT JOIN d dt ON dt.agent_id = k.team_leader_id
