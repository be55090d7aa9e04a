WITH h AS (SELECT DISTINCT ON (month_key, agent_id) *, month_key // 100 * 12 + month_key % 100 AS m FROM agent_history),
b AS (SELECT agent_id, year(sale_date) * 12 + month(sale_date) AS m, coalesce(gross_premium, 0) AS g
      FROM (SELECT DISTINCT ON (booking_id) * FROM premium_bookings WHERE sale_date IS NOT NULL))
SELECT h.month_key, h.agent_id, rtrim(any_value(h.agent_type), ' ') AS agent_type, any_value(h.branch_id) AS branch_id,
       any_value(h.area_id) AS area_id,
       CAST(any_value(h.m) - (SELECT year(hire_date) * 12 + month(hire_date) FROM agent_roster r WHERE r.agent_id = h.agent_id)
            AS INTEGER) AS tenure_months,
       coalesce(sum(g) FILTER (b.m = h.m), 0) AS gross_premium, count(g) FILTER (b.m = h.m) AS bookings,
       coalesce(sum(g) FILTER (b.m > h.m - 12), 0) AS gross_12m, CAST(any_value(h.m) - max(b.m) AS INTEGER) AS months_idle
FROM h LEFT JOIN b ON b.agent_id = h.agent_id AND b.m <= h.m
GROUP BY h.month_key, h.agent_id
