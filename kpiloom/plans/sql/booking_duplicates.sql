SELECT booking_id, count(*) AS copies, min(booked_at) AS first_booked_at, max(booked_at) AS last_booked_at
FROM premium_bookings
GROUP BY booking_id
HAVING count(*) >= 2
