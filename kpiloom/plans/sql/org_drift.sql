WITH b AS (SELECT DISTINCT ON (booking_id) * FROM premium_bookings),
j AS (
  SELECT b.agent_id, b.sale_date,
         (b.branch_id IS DISTINCT FROM r.branch_id OR b.area_id IS DISTINCT FROM r.area_id
          OR b.dept_leader_id IS DISTINCT FROM r.dept_leader_id
          OR b.team_leader_id IS DISTINCT FROM r.team_leader_id) AS drift
  FROM b JOIN agent_roster r ON r.agent_id = b.agent_id)
SELECT agent_id, count(*) FILTER (WHERE drift) AS drifted, count(*) AS total,
       max(sale_date) FILTER (WHERE drift) AS last_drift_date
FROM j GROUP BY agent_id HAVING count(*) FILTER (WHERE drift) > 0
