WITH b AS (SELECT DISTINCT ON (booking_id) * FROM premium_bookings
           WHERE trim(channel, ' ') IN ('YX', 'SZ') AND sale_date IS NOT NULL),
g AS (SELECT branch_id, CAST(year(sale_date) * 100 + month(sale_date) AS INTEGER) AS month_key,
             coalesce(sum(gross_premium) FILTER (WHERE trim(channel, ' ') = 'YX'), 0) AS yx_gross,
             coalesce(sum(gross_premium) FILTER (WHERE trim(channel, ' ') = 'SZ'), 0) AS sz_gross
      FROM b GROUP BY ALL)
SELECT *, CASE WHEN yx_gross + sz_gross <> 0 THEN CAST(yx_gross AS DOUBLE) / CAST(yx_gross + sz_gross AS DOUBLE) END AS yx_share
FROM g
