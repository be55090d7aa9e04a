WITH b AS (SELECT DISTINCT ON (booking_id) * FROM premium_bookings
           WHERE trim(channel, ' ') IN ('YX', 'SZ') AND sale_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'),
g AS (SELECT trim(channel, ' ') AS channel, agent_id, coalesce(sum(gross_premium), 0) AS gross FROM b GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY channel ORDER BY gross DESC, agent_id) AS rank FROM g),
n AS (SELECT agent_id, min(trim(agent_name, ' ')) AS agent_name FROM agent_directory GROUP BY agent_id)
SELECT channel, CAST(rank AS INTEGER) AS rank, r.agent_id, n.agent_name, gross
FROM r LEFT JOIN n ON n.agent_id = r.agent_id WHERE rank <= 20
