WITH b AS (SELECT DISTINCT ON (booking_id) * FROM premium_bookings
           WHERE sale_date IS NOT NULL AND gross_premium IS NOT NULL),
d AS (SELECT year(sale_date) * 100 + month(sale_date) AS month_key, gross_premium AS g,
             greatest(0, booked_at::DATE - last_day(sale_date)) AS delay FROM b),
days AS (SELECT DISTINCT month_key, delay FROM d)
SELECT days.month_key, days.delay, count(*) AS bookings, sum(g) AS recorded,
       sum(g)::DOUBLE / nullif((SELECT sum(g) FROM d whole WHERE whole.month_key = days.month_key), 0)::DOUBLE AS share
FROM days JOIN d ON d.month_key = days.month_key AND d.delay <= days.delay
GROUP BY days.month_key, days.delay
