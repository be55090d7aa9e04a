SELECT DISTINCT ON (booking_id) *, CAST(year(sale_date) * 100 + month(sale_date) AS INTEGER) AS sale_month
FROM premium_bookings
