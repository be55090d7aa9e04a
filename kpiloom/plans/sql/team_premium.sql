WITH b AS (SELECT DISTINCT ON (booking_id) * FROM premium_bookings
           WHERE trim(channel, ' ') = 'YX' AND sale_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'),
a AS (SELECT branch_id, area_id, dept_leader_id, team_leader_id, agent_id,
             sum(gross_premium) AS g, sum(standard_premium) AS s FROM b GROUP BY ALL)
SELECT 'YX' AS channel, branch_id, area_id, dept_leader_id, team_leader_id,
       coalesce(sum(g) FILTER (WHERE s BETWEEN -10000000 AND 10000000), 0) AS gross_premium,
       coalesce(sum(s) FILTER (WHERE s BETWEEN -10000000 AND 10000000), 0) AS standard_premium,
       count(*) FILTER (WHERE s BETWEEN -10000000 AND 10000000) AS in_band_agents
FROM a GROUP BY ALL
