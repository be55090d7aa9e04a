WITH b AS (SELECT DISTINCT ON (booking_id) * FROM premium_bookings
           WHERE trim(channel, ' ') IN ('YX', 'SZ') AND dept_leader_id IS NOT NULL
             AND (sale_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30' OR sale_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30')),
g AS (SELECT trim(channel, ' ') AS channel, branch_id, dept_leader_id,
             coalesce(sum(gross_premium) FILTER (WHERE sale_date >= DATE '2025-06-01'), 0) AS current,
             coalesce(sum(gross_premium) FILTER (WHERE sale_date < DATE '2025-06-01'), 0) AS prior
      FROM b GROUP BY ALL),
r AS (SELECT *, CASE WHEN prior <> 0 THEN CAST(current - prior AS DOUBLE) / CAST(prior AS DOUBLE) END AS growth FROM g)
SELECT *, CAST(row_number() OVER (PARTITION BY channel, branch_id ORDER BY growth DESC NULLS LAST, dept_leader_id) AS INTEGER) AS rank
FROM r
