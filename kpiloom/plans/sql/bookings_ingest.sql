SELECT DISTINCT ON (booking_id) booking_id, policy_no, agent_id, trim(channel, ' ') AS channel, branch_id, area_id,
       dept_leader_id, team_leader_id, sale_date, gross_premium, standard_premium, booked_at
FROM premium_bookings
WHERE sale_date IS NOT NULL AND gross_premium IS NOT NULL AND standard_premium IS NOT NULL
