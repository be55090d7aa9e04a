WITH b AS (SELECT DISTINCT ON (booking_id) * FROM premium_bookings
           WHERE trim(channel, ' ') IN ('YX', 'SZ') AND sale_date IS NOT NULL)
SELECT trim(channel, ' ') AS channel, branch_id, area_id, dept_leader_id, team_leader_id,
       CAST(year(sale_date) * 100 + month(sale_date) AS INTEGER) AS month_key,
       coalesce(sum(gross_premium), 0) AS gross_premium, coalesce(sum(standard_premium), 0) AS standard_premium,
       count(*) AS bookings
FROM b GROUP BY ALL
