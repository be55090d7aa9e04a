WITH b AS (SELECT DISTINCT ON (booking_id) * REPLACE (trim(channel, ' ') AS channel) FROM premium_bookings
           WHERE sale_date IS NOT NULL),
m AS (SELECT *, year(sale_date) * 100 + month(sale_date) AS month_key, coalesce(gross_premium, 0) AS g FROM b),
credits AS (
    SELECT channel, branch_id, area_id, dept_leader_id, team_leader_id, month_key, g AS booked, 0 AS restated FROM m
    UNION ALL
    SELECT m.channel, r.branch_id, r.area_id, r.dept_leader_id, r.team_leader_id, month_key, 0, g
    FROM m JOIN agent_roster r USING (agent_id)
    UNION ALL
    SELECT channel, branch_id, area_id, dept_leader_id, team_leader_id, month_key, 0, g
    FROM m WHERE agent_id NOT IN (SELECT agent_id FROM agent_roster))
SELECT channel, branch_id, area_id, dept_leader_id, team_leader_id, month_key, sum(booked) AS booked_value,
       sum(restated) AS restated_value
FROM credits GROUP BY ALL
