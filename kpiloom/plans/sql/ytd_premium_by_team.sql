WITH b AS (SELECT DISTINCT ON (booking_id) * FROM premium_bookings WHERE trim(channel, ' ') IN ('YX', 'SZ'))
SELECT trim(channel, ' ') AS channel, branch_id, area_id, dept_leader_id, team_leader_id,
       coalesce(sum(gross_premium) FILTER (WHERE sale_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-15'), 0) AS ytd_gross,
       coalesce(sum(gross_premium) FILTER (WHERE sale_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-15'), 0) AS prior_ytd_gross,
       coalesce(sum(standard_premium) FILTER (WHERE sale_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-15'), 0) AS ytd_standard,
       coalesce(sum(standard_premium) FILTER (WHERE sale_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-15'), 0) AS prior_ytd_standard
FROM b
WHERE sale_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-15' OR sale_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-15'
GROUP BY ALL
