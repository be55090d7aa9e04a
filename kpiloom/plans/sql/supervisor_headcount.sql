WITH h AS (SELECT month_key, branch_id, area_id, rtrim(dept_name, ' ') AS dept_name, rtrim(team_name, ' ') AS team_name
           FROM agent_history
           WHERE month_key IN (202506, 202406) AND rtrim(agent_type, ' ') IN ('AS', 'SS', 'UM', 'AD')),
g AS (SELECT branch_id, area_id, dept_name, team_name,
             count(*) FILTER (WHERE month_key = 202506) AS current_value,
             count(*) FILTER (WHERE month_key = 202406) AS prior_value
      FROM h GROUP BY ALL)
SELECT 'YX' AS channel, trim(b.branch_name, ' ') AS branch_name, trim(a.area_name, ' ') AS area_name,
       g.dept_name, g.team_name, g.current_value, g.prior_value
FROM g LEFT JOIN branch_names b ON b.branch_id = g.branch_id LEFT JOIN area_names a ON a.area_id = g.area_id
