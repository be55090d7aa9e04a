WITH b AS (SELECT DISTINCT ON (booking_id) * REPLACE (trim(channel, ' ') AS channel) FROM premium_bookings),
now_ AS (SELECT channel, branch_id, agent_id, coalesce(sum(gross_premium), 0) AS v FROM b
         WHERE sale_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30' GROUP BY ALL),
then_ AS (SELECT channel, branch_id, agent_id, coalesce(sum(gross_premium), 0) AS v FROM b
          WHERE sale_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30' GROUP BY ALL)
SELECT channel, branch_id, CASE WHEN t.v IS NULL THEN 'gained' WHEN n.v IS NULL THEN 'lost' ELSE 'kept' END AS driver,
       count(*) AS agents, coalesce(sum(n.v), 0) AS current_value, coalesce(sum(t.v), 0) AS prior_value,
       coalesce(sum(n.v), 0) - coalesce(sum(t.v), 0) AS change
FROM now_ n FULL JOIN then_ t USING (channel, branch_id, agent_id)
GROUP BY ALL
