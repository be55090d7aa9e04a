WITH h AS (
  SELECT DISTINCT month_key, agent_id, rtrim(agent_type, ' ') AS agent_type, branch_id, area_id,
         rtrim(dept_name, ' ') AS dept_name, rtrim(team_name, ' ') AS team_name,
         (month_key // 100) * 12 + month_key % 100 AS idx
  FROM agent_history),
s AS (
  SELECT *, CASE WHEN lag(idx) OVER w = idx - 1
                  AND lag(agent_type) OVER w IS NOT DISTINCT FROM agent_type
                  AND lag(branch_id) OVER w IS NOT DISTINCT FROM branch_id
                  AND lag(area_id) OVER w IS NOT DISTINCT FROM area_id
                  AND lag(dept_name) OVER w IS NOT DISTINCT FROM dept_name
                  AND lag(team_name) OVER w IS NOT DISTINCT FROM team_name THEN 0 ELSE 1 END AS start
  FROM h WINDOW w AS (PARTITION BY agent_id ORDER BY month_key)),
r AS (SELECT *, sum(start) OVER (PARTITION BY agent_id ORDER BY month_key) AS run FROM s)
SELECT agent_id, min(month_key) AS from_month, max(month_key) AS to_month, CAST(count(*) AS INTEGER) AS months,
       any_value(agent_type) AS agent_type, any_value(branch_id) AS branch_id, any_value(area_id) AS area_id,
       any_value(dept_name) AS dept_name, any_value(team_name) AS team_name
FROM r GROUP BY agent_id, run
