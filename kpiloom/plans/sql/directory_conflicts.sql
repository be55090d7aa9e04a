WITH d AS (
  SELECT agent_id, count(*) AS entries, count(DISTINCT trim(agent_name, ' ')) AS names
  FROM agent_directory GROUP BY agent_id HAVING count(*) >= 2),
leaders AS (
  SELECT dept_leader_id AS id FROM premium_bookings UNION SELECT team_leader_id FROM premium_bookings
  UNION SELECT dept_leader_id FROM agent_roster UNION SELECT team_leader_id FROM agent_roster)
SELECT agent_id, entries, names, agent_id IN (SELECT id FROM leaders WHERE id IS NOT NULL) AS is_leader
FROM d
