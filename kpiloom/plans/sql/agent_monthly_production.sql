WITH b AS (SELECT DISTINCT ON (booking_id) * FROM premium_bookings WHERE sale_date IS NOT NULL)
SELECT agent_id, trim(channel, ' ') AS channel, CAST(year(sale_date) * 100 + month(sale_date) AS INTEGER) AS month_key,
       sum(gross_premium) AS gross_premium, sum(standard_premium) AS standard_premium, count(*) AS bookings
FROM b GROUP BY ALL
