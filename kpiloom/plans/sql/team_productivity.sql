WITH b AS (SELECT DISTINCT ON (booking_id) * REPLACE (trim(channel, ' ') AS channel) FROM premium_bookings
           WHERE trim(channel, ' ') IN ('YX', 'SZ') AND sale_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'),
a AS (SELECT channel, branch_id, area_id, dept_leader_id, team_leader_id, agent_id, sum(gross_premium) AS g,
             sum(standard_premium) AS s FROM b GROUP BY ALL),
sold AS (SELECT channel, branch_id, area_id, dept_leader_id, team_leader_id,
                coalesce(sum(g) FILTER (WHERE s BETWEEN -10000000 AND 10000000), 0) AS g,
                count(*) FILTER (WHERE s BETWEEN 0 AND 10000000) AS active FROM a GROUP BY ALL),
staff AS (SELECT trim(channel, ' ') AS channel, branch_id, area_id, dept_leader_id, team_leader_id, count(*) AS heads
          FROM agent_roster WHERE trim(channel, ' ') IN ('YX', 'SZ') AND hire_date <= DATE '2025-06-01'
            AND coalesce(leave_date, DATE '2025-06-01') >= DATE '2025-06-01' GROUP BY ALL),
t AS (SELECT coalesce(x.channel, y.channel) AS channel, coalesce(x.branch_id, y.branch_id) AS branch_id,
             coalesce(x.area_id, y.area_id) AS area_id, coalesce(x.dept_leader_id, y.dept_leader_id) AS dept_leader_id,
             coalesce(x.team_leader_id, y.team_leader_id) AS team_leader_id, coalesce(g, 0) AS gross_premium,
             coalesce(active, 0) AS active_agents, coalesce(heads, 0) AS headcount
      FROM sold x FULL JOIN staff y ON x.channel = y.channel AND x.branch_id = y.branch_id AND x.area_id = y.area_id
        AND x.dept_leader_id IS NOT DISTINCT FROM y.dept_leader_id
        AND x.team_leader_id IS NOT DISTINCT FROM y.team_leader_id)
SELECT t.*, trim(branch_name, ' ') AS branch_name, trim(area_name, ' ') AS area_name,
       CASE WHEN headcount > 0 THEN gross_premium::DOUBLE / headcount END AS premium_per_agent,
       CASE WHEN headcount > 0 THEN active_agents / headcount END AS active_share
FROM t LEFT JOIN branch_names USING (branch_id) LEFT JOIN area_names USING (area_id)
