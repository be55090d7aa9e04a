WITH b AS (SELECT DISTINCT ON (booking_id) * FROM premium_bookings WHERE sale_date IS NOT NULL),
s AS (SELECT trim(channel, ' ') AS channel, CAST(year(sale_date) * 100 + month(sale_date) AS INTEGER) AS month_key,
             agent_id, sum(standard_premium) AS s FROM b GROUP BY ALL HAVING sum(standard_premium) IS NOT NULL)
SELECT channel, month_key,
       CASE WHEN s < 0 THEN 'negative' WHEN s < 1000 THEN '0' WHEN s < 3000 THEN '1k' WHEN s < 10000 THEN '3k'
            WHEN s < 20000 THEN '10k' WHEN s < 30000 THEN '20k' WHEN s < 50000 THEN '30k'
            WHEN s < 100000 THEN '50k' WHEN s <= 10000000 THEN '100k' ELSE 'over_cap' END AS band,
       count(*) AS agents
FROM s GROUP BY ALL
