WITH b AS (
  SELECT DISTINCT ON (booking_id) booking_id, trim(channel, ' ') AS channel, branch_id, area_id,
         dept_leader_id, team_leader_id
  FROM premium_bookings WHERE trim(channel, ' ') IN ('YX', 'SZ')),
k AS (
  SELECT channel, branch_id, area_id, dept_leader_id, team_leader_id, count(*) AS bookings
  FROM b GROUP BY ALL),
named AS (SELECT DISTINCT agent_id FROM agent_directory WHERE agent_name IS NOT NULL),
issues AS (
  SELECT k.*, CASE WHEN dept_leader_id IS NULL THEN 'no_dept_leader'
                   WHEN dept_leader_id NOT IN (SELECT agent_id FROM named) THEN 'dept_leader_unnamed' END AS issue
  FROM k
  UNION ALL
  SELECT k.*, CASE WHEN team_leader_id IS NULL THEN 'no_team_leader'
                   WHEN team_leader_id NOT IN (SELECT agent_id FROM named) THEN 'team_leader_unnamed' END
  FROM k)
SELECT channel, branch_id, area_id, dept_leader_id, team_leader_id, issue, bookings
FROM issues WHERE issue IS NOT NULL
