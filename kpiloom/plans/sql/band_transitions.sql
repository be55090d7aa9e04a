WITH b AS (SELECT DISTINCT ON (booking_id) * FROM premium_bookings WHERE sale_date IS NOT NULL),
s AS (SELECT trim(channel, ' ') AS channel, date_trunc('month', sale_date)::DATE AS m, agent_id, sum(standard_premium) AS s
      FROM b GROUP BY ALL HAVING sum(standard_premium) IS NOT NULL),
bands AS (SELECT channel, m, agent_id,
       CASE WHEN s < 0 THEN 'negative' WHEN s < 1000 THEN '0' WHEN s < 3000 THEN '1k' WHEN s < 10000 THEN '3k'
            WHEN s < 20000 THEN '10k' WHEN s < 30000 THEN '20k' WHEN s < 50000 THEN '30k'
            WHEN s < 100000 THEN '50k' WHEN s <= 10000000 THEN '100k' ELSE 'over_cap' END AS band FROM s),
moves AS (SELECT coalesce(now.channel, old.channel) AS channel, coalesce(now.m, (old.m + INTERVAL 1 MONTH)::DATE) AS m,
                 coalesce(old.band, 'none') AS from_band, coalesce(now.band, 'none') AS to_band
          FROM bands now FULL JOIN bands old
            ON now.channel = old.channel AND now.agent_id = old.agent_id AND now.m = (old.m + INTERVAL 1 MONTH)::DATE)
SELECT channel, CAST(year(m) * 100 + month(m) AS INTEGER) AS month_key, from_band, to_band, count(*) AS agents
FROM moves WHERE m > (SELECT min(m) FROM s) AND m <= (SELECT max(m) FROM s) GROUP BY ALL
