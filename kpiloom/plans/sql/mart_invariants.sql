WITH t AS (
  SELECT 'total' AS "check", channel, level, NULL::VARCHAR AS branch_name, NULL::VARCHAR AS area_name,
         NULL::VARCHAR AS dept_name, NULL::VARCHAR AS team_name, kpi, period_key,
         coalesce(sum(coalesce(current_value, 0)) FILTER (WHERE branch_name IS DISTINCT FROM 'TOTAL'), 0) AS exp_cur,
         sum(coalesce(current_value, 0)) FILTER (WHERE branch_name = 'TOTAL') AS act_cur,
         coalesce(sum(coalesce(prior_value, 0)) FILTER (WHERE branch_name IS DISTINCT FROM 'TOTAL'), 0) AS exp_pri,
         sum(coalesce(prior_value, 0)) FILTER (WHERE branch_name = 'TOTAL') AS act_pri
  FROM kpi_store GROUP BY channel, level, kpi, period_key
  UNION ALL
  SELECT 'channel', NULL, level, branch_name, area_name, dept_name, team_name, kpi, period_key,
         coalesce(sum(coalesce(current_value, 0)) FILTER (WHERE channel IN ('YX', 'SZ')), 0),
         sum(coalesce(current_value, 0)) FILTER (WHERE channel = 'ALL'),
         coalesce(sum(coalesce(prior_value, 0)) FILTER (WHERE channel IN ('YX', 'SZ')), 0),
         sum(coalesce(prior_value, 0)) FILTER (WHERE channel = 'ALL')
  FROM kpi_store WHERE channel IN ('YX', 'SZ', 'ALL')
  GROUP BY level, branch_name, area_name, dept_name, team_name, kpi, period_key),
m AS (
  SELECT "check", 'current' AS measure, channel, level, branch_name, area_name, dept_name, team_name, kpi, period_key,
         exp_cur AS expected, act_cur AS actual FROM t
  UNION ALL
  SELECT "check", 'prior', channel, level, branch_name, area_name, dept_name, team_name, kpi, period_key,
         exp_pri, act_pri FROM t)
SELECT * FROM m WHERE actual IS NULL OR actual <> expected
