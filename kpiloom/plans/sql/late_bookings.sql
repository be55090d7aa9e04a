WITH b AS (
  SELECT booking_id, arg_min(agent_id, booked_at) AS agent_id, arg_min(sale_date, booked_at) AS sale_date,
         min(booked_at) AS booked_at, arg_min(gross_premium, booked_at) AS gross_premium
  FROM premium_bookings WHERE sale_date IS NOT NULL GROUP BY booking_id)
SELECT booking_id, agent_id, sale_date, booked_at,
       CAST(date_diff('day', sale_date, CAST(booked_at AS DATE)) AS INTEGER) AS lag_days, gross_premium
FROM b
WHERE CAST(booked_at AS DATE) > date_trunc('month', sale_date) + INTERVAL 1 MONTH + INTERVAL 1 DAY
