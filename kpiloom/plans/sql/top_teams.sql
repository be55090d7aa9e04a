WITH b AS (SELECT DISTINCT ON (booking_id) * FROM premium_bookings
           WHERE trim(channel, ' ') IN ('YX', 'SZ') AND sale_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'),
a AS (SELECT trim(channel, ' ') AS channel, branch_id, area_id, dept_leader_id, team_leader_id, agent_id,
             sum(gross_premium) AS g, sum(standard_premium) AS s FROM b GROUP BY ALL),
t AS (SELECT channel, branch_id, area_id, dept_leader_id, team_leader_id,
             coalesce(sum(g) FILTER (WHERE s BETWEEN -10000000 AND 10000000), 0) AS gross_premium
      FROM a GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY branch_id ORDER BY gross_premium DESC, channel ASC NULLS LAST,
             area_id ASC NULLS LAST, dept_leader_id ASC NULLS LAST, team_leader_id ASC NULLS LAST) AS rank FROM t)
SELECT branch_id, CAST(rank AS INTEGER) AS rank, channel, area_id, dept_leader_id, team_leader_id, gross_premium
FROM r WHERE rank <= 10
