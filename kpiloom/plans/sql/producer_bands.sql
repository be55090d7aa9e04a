WITH b AS (SELECT DISTINCT ON (booking_id) * FROM premium_bookings
           WHERE trim(channel, ' ') = 'YX' AND sale_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'),
a AS (SELECT branch_id, area_id, dept_leader_id, team_leader_id, agent_id, sum(standard_premium) AS s
      FROM b GROUP BY ALL)
SELECT 'YX' AS channel, branch_id, area_id, dept_leader_id, team_leader_id,
       count(*) FILTER (WHERE s BETWEEN 0 AND 10000000) AS active_agents,
       count(*) FILTER (WHERE s BETWEEN 1000 AND 10000000) AS agents_1k,
       count(*) FILTER (WHERE s BETWEEN 3000 AND 10000000) AS agents_3k,
       count(*) FILTER (WHERE s BETWEEN 10000 AND 10000000) AS agents_10k,
       count(*) FILTER (WHERE s BETWEEN 20000 AND 10000000) AS agents_20k,
       count(*) FILTER (WHERE s BETWEEN 30000 AND 10000000) AS agents_30k,
       count(*) FILTER (WHERE s BETWEEN 50000 AND 10000000) AS agents_50k,
       count(*) FILTER (WHERE s BETWEEN 100000 AND 10000000) AS agents_100k
FROM a GROUP BY ALL
