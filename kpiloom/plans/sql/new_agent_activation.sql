WITH a AS (SELECT agent_id, trim(channel, ' ') AS channel, hire_date FROM agent_roster
           WHERE hire_date BETWEEN DATE '2023-01-01' AND DATE '2025-06-30'),
f AS (SELECT a.agent_id, min(b.sale_date) AS first_sale
      FROM a JOIN premium_bookings b ON b.agent_id = a.agent_id
      WHERE b.sale_date >= a.hire_date AND b.gross_premium > 0 GROUP BY a.agent_id)
SELECT a.agent_id, a.channel, a.hire_date, f.first_sale,
       CAST(date_diff('day', a.hire_date, f.first_sale) AS INTEGER) AS days_to_first_sale
FROM a LEFT JOIN f USING (agent_id)
