WITH cur AS (
  SELECT branch_id, area_id, dept_leader_id, team_leader_id,
         coalesce(sum(g) FILTER (WHERE s BETWEEN -10000000 AND 10000000), 0) AS gross
  FROM (SELECT branch_id, area_id, dept_leader_id, team_leader_id, agent_id,
               sum(gross_premium) AS g, sum(standard_premium) AS s
        FROM (SELECT DISTINCT ON (booking_id) * FROM premium_bookings
              WHERE trim(channel, ' ') = 'YX' AND sale_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30')
        GROUP BY ALL)
  GROUP BY ALL),
pri AS (
  SELECT branch_id, area_id, dept_leader_id, team_leader_id,
         coalesce(sum(g) FILTER (WHERE s BETWEEN -10000000 AND 10000000), 0) AS gross
  FROM (SELECT branch_id, area_id, dept_leader_id, team_leader_id, agent_id,
               sum(gross_premium) AS g, sum(standard_premium) AS s
        FROM (SELECT DISTINCT ON (booking_id) * FROM premium_bookings
              WHERE trim(channel, ' ') = 'YX' AND sale_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30')
        GROUP BY ALL)
  GROUP BY ALL),
j AS (SELECT CASE WHEN c.gross IS NOT NULL OR c.branch_id IS NOT NULL THEN c.branch_id ELSE p.branch_id END AS branch_id, CASE WHEN c.gross IS NOT NULL OR c.branch_id IS NOT NULL THEN c.area_id ELSE p.area_id END AS area_id, CASE WHEN c.gross IS NOT NULL OR c.branch_id IS NOT NULL THEN c.dept_leader_id ELSE p.dept_leader_id END AS dept_leader_id, CASE WHEN c.gross IS NOT NULL OR c.branch_id IS NOT NULL THEN c.team_leader_id ELSE p.team_leader_id END AS team_leader_id, coalesce(c.gross, 0) AS current_value, coalesce(p.gross, 0) AS prior_value
      FROM cur c FULL JOIN pri p ON c.branch_id = p.branch_id AND c.area_id = p.area_id AND c.dept_leader_id = p.dept_leader_id AND c.team_leader_id = p.team_leader_id),
d AS (SELECT agent_id, count(*) AS n, max(agent_name) AS name FROM agent_directory GROUP BY agent_id)
SELECT 'YX' AS channel, trim(b.branch_name, ' ') AS branch_name, trim(a.area_name, ' ') AS area_name,
       CASE WHEN dd.n > 1 THEN error('ambiguous leader') ELSE trim(dd.name, ' ') || ' Dept' END AS dept_name,
       CASE WHEN dt.n > 1 THEN error('ambiguous leader') ELSE trim(dt.name, ' ') || ' Team' END AS team_name,
       j.current_value, j.prior_value
FROM j LEFT JOIN branch_names b ON b.branch_id = j.branch_id
LEFT JOIN area_names a ON a.area_id = j.area_id
LEFT JOIN d dd ON dd.agent_id = j.dept_leader_id
LEFT JOIN d dt ON dt.agent_id = j.team_leader_id
