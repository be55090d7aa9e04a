-- Derived mart from stored single-channel team rows; processed_at of derived rows is the run stamp and left out.
WITH t AS (
  SELECT channel, level, branch_name, area_name,
         coalesce(dept_name, 'Leaderless Dept') AS dept_name, coalesce(team_name, 'Leaderless Team') AS team_name,
         kpi, period_key, current_value, prior_value
  FROM kpi_store
  WHERE channel IN ('YX', 'SZ') AND level = 'team' AND branch_name IS DISTINCT FROM 'TOTAL'),
team AS (
  SELECT * FROM t
  UNION ALL
  SELECT channel, 'team', 'TOTAL', '', '', '', kpi, period_key, sum(current_value), sum(prior_value)
  FROM t GROUP BY channel, kpi, period_key),
levels AS (
  SELECT channel, 'dept' AS level, branch_name, area_name, dept_name, '' AS team_name, kpi, period_key,
         sum(current_value) AS current_value, sum(prior_value) AS prior_value
  FROM team GROUP BY channel, branch_name, area_name, dept_name, kpi, period_key
  UNION ALL
  SELECT channel, 'area', branch_name, area_name, '', '', kpi, period_key, sum(current_value), sum(prior_value)
  FROM team GROUP BY channel, branch_name, area_name, kpi, period_key
  UNION ALL
  SELECT channel, 'branch', branch_name, '', '', '', kpi, period_key, sum(current_value), sum(prior_value)
  FROM team GROUP BY channel, branch_name, kpi, period_key),
single AS (SELECT * FROM team UNION ALL SELECT * FROM levels)
SELECT channel, level, branch_name, area_name, dept_name, team_name, kpi, period_key,
       CAST(current_value AS DECIMAL(28,4)) AS current_value, CAST(prior_value AS DECIMAL(28,4)) AS prior_value
FROM single
UNION ALL
SELECT 'ALL', level, branch_name, area_name, dept_name, team_name, kpi, period_key,
       CAST(sum(coalesce(current_value, 0)) AS DECIMAL(28,4)), CAST(sum(coalesce(prior_value, 0)) AS DECIMAL(28,4))
FROM single GROUP BY level, branch_name, area_name, dept_name, team_name, kpi, period_key
