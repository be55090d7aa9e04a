WITH v AS (SELECT channel, level, branch_name, area_name,
                  CASE WHEN level = 'team' THEN coalesce(dept_name, 'Leaderless Dept') ELSE dept_name END AS dept_name,
                  CASE WHEN level = 'team' THEN coalesce(team_name, 'Leaderless Team') ELSE team_name END AS team_name,
                  kpi, period_key, sum(current_value) AS value FROM kpi_store GROUP BY ALL)
SELECT v.*, v.value - p.value AS change
FROM v LEFT JOIN v p ON v.period_key < 1000000
  AND p.period_key = CASE WHEN v.period_key % 100 = 1 THEN v.period_key - 89 ELSE v.period_key - 1 END
  AND v.channel = p.channel AND v.level = p.level AND v.kpi = p.kpi
  AND v.branch_name IS NOT DISTINCT FROM p.branch_name AND v.area_name IS NOT DISTINCT FROM p.area_name
  AND v.dept_name IS NOT DISTINCT FROM p.dept_name AND v.team_name IS NOT DISTINCT FROM p.team_name
