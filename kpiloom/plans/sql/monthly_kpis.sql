-- All twelve KPIs per team for 202501..202506 (as_of 2025-06-15); processed_at is a run stamp and left out.
WITH months AS (
  SELECT m, make_date(m // 100, m % 100, 1) AS s, last_day(make_date(m // 100, m % 100, 1)) AS e,
         make_date(m // 100 - 1, m % 100, 1) AS ps, last_day(make_date(m // 100 - 1, m % 100, 1)) AS pe
  FROM (VALUES (202501), (202502), (202503), (202504), (202505), (202506)) t(m)),
b AS (SELECT DISTINCT ON (booking_id) booking_id, agent_id, trim(channel, ' ') AS ch, branch_id, area_id,
             dept_leader_id, team_leader_id, sale_date, gross_premium, standard_premium
      FROM premium_bookings WHERE trim(channel, ' ') IN ('YX', 'SZ')),
sides AS (SELECT m.m, 'c' AS side, b.* FROM b JOIN months m ON b.sale_date BETWEEN m.s AND m.e
          UNION ALL
          SELECT m.m, 'p' AS side, b.* FROM b JOIN months m ON b.sale_date BETWEEN m.ps AND m.pe),
ag AS (SELECT m, side, ch, branch_id, area_id, dept_leader_id, team_leader_id, agent_id,
              sum(gross_premium) AS g, sum(standard_premium) AS s FROM sides GROUP BY ALL),
tm AS (SELECT m, side, ch, branch_id, area_id, dept_leader_id, team_leader_id,
         CAST(coalesce(sum(g) FILTER (WHERE s BETWEEN -10000000 AND 10000000), 0) AS DECIMAL(28,4)) AS gross_premium,
         CAST(coalesce(sum(s) FILTER (WHERE s BETWEEN -10000000 AND 10000000), 0) AS DECIMAL(28,4)) AS standard_premium,
         CAST(count(*) FILTER (WHERE s BETWEEN 0 AND 10000000) AS DECIMAL(28,4)) AS active_agents,
         CAST(count(*) FILTER (WHERE s BETWEEN 1000 AND 10000000) AS DECIMAL(28,4)) AS agents_1k,
         CAST(count(*) FILTER (WHERE s BETWEEN 3000 AND 10000000) AS DECIMAL(28,4)) AS agents_3k,
         CAST(count(*) FILTER (WHERE s BETWEEN 10000 AND 10000000) AS DECIMAL(28,4)) AS agents_10k,
         CAST(count(*) FILTER (WHERE s BETWEEN 20000 AND 10000000) AS DECIMAL(28,4)) AS agents_20k,
         CAST(count(*) FILTER (WHERE s BETWEEN 30000 AND 10000000) AS DECIMAL(28,4)) AS agents_30k,
         CAST(count(*) FILTER (WHERE s BETWEEN 50000 AND 10000000) AS DECIMAL(28,4)) AS agents_50k,
         CAST(count(*) FILTER (WHERE s BETWEEN 100000 AND 10000000) AS DECIMAL(28,4)) AS agents_100k
       FROM ag GROUP BY ALL),
kp AS (UNPIVOT tm ON gross_premium, standard_premium, active_agents, agents_1k, agents_3k, agents_10k,
                     agents_20k, agents_30k, agents_50k, agents_100k INTO NAME kpi VALUE v),
r AS (SELECT trim(channel, ' ') AS ch, branch_id, area_id, dept_leader_id, team_leader_id, hire_date, leave_date
      FROM agent_roster WHERE trim(channel, ' ') IN ('YX', 'SZ')),
hc AS (SELECT m.m, 'c' AS side, r.ch, r.branch_id, r.area_id, r.dept_leader_id, r.team_leader_id,
              'opening_headcount' AS kpi, CAST(count(*) AS DECIMAL(28,4)) AS v
       FROM r JOIN months m ON r.hire_date <= m.s AND (r.leave_date IS NULL OR r.leave_date >= m.s) GROUP BY ALL
       UNION ALL
       SELECT m.m, 'p', r.ch, r.branch_id, r.area_id, r.dept_leader_id, r.team_leader_id,
              'opening_headcount', CAST(count(*) AS DECIMAL(28,4))
       FROM r JOIN months m ON r.hire_date <= m.ps AND (r.leave_date IS NULL OR r.leave_date >= m.ps) GROUP BY ALL),
allk AS (SELECT m, side, ch, branch_id, area_id, dept_leader_id, team_leader_id, kpi, v FROM kp
         UNION ALL SELECT * FROM hc),
c AS (SELECT * FROM allk WHERE side = 'c'),
p AS (SELECT * FROM allk WHERE side = 'p'),
j AS (SELECT CASE WHEN c.m IS NOT NULL THEN c.m ELSE p.m END AS m,
             CASE WHEN c.m IS NOT NULL THEN c.ch ELSE p.ch END AS ch,
             CASE WHEN c.m IS NOT NULL THEN c.kpi ELSE p.kpi END AS kpi,
             CASE WHEN c.m IS NOT NULL THEN c.branch_id ELSE p.branch_id END AS branch_id,
             CASE WHEN c.m IS NOT NULL THEN c.area_id ELSE p.area_id END AS area_id,
             CASE WHEN c.m IS NOT NULL THEN c.dept_leader_id ELSE p.dept_leader_id END AS dept_leader_id,
             CASE WHEN c.m IS NOT NULL THEN c.team_leader_id ELSE p.team_leader_id END AS team_leader_id,
             coalesce(c.v, 0) AS current_value, coalesce(p.v, 0) AS prior_value
      FROM c FULL JOIN p ON c.m = p.m AND c.ch = p.ch AND c.kpi = p.kpi AND c.branch_id = p.branch_id
                        AND c.area_id = p.area_id AND c.dept_leader_id = p.dept_leader_id
                        AND c.team_leader_id = p.team_leader_id),
d AS (SELECT agent_id, count(*) AS n, max(agent_name) AS name FROM agent_directory GROUP BY agent_id),
sup AS (SELECT m.m, h.branch_id, h.area_id, rtrim(h.dept_name, ' ') AS dept_name, rtrim(h.team_name, ' ') AS team_name,
               count(*) FILTER (WHERE h.month_key = m.m) AS cv, count(*) FILTER (WHERE h.month_key = m.m - 100) AS pv
        FROM agent_history h JOIN months m ON h.month_key IN (m.m, m.m - 100)
        WHERE rtrim(h.agent_type, ' ') IN ('AS', 'SS', 'UM', 'AD')
        GROUP BY ALL)
SELECT j.ch AS channel, 'team' AS level, trim(b.branch_name, ' ') AS branch_name, trim(a.area_name, ' ') AS area_name,
       CASE WHEN dd.n > 1 THEN error('ambiguous leader') ELSE trim(dd.name, ' ') || ' Dept' END AS dept_name,
       CASE WHEN dt.n > 1 THEN error('ambiguous leader') ELSE trim(dt.name, ' ') || ' Team' END AS team_name,
       j.kpi, CAST(j.m AS INTEGER) AS period_key, j.current_value, j.prior_value
FROM j LEFT JOIN branch_names b ON b.branch_id = j.branch_id
LEFT JOIN area_names a ON a.area_id = j.area_id
LEFT JOIN d dd ON dd.agent_id = j.dept_leader_id
LEFT JOIN d dt ON dt.agent_id = j.team_leader_id
UNION ALL
SELECT 'YX', 'team', trim(b.branch_name, ' '), trim(a.area_name, ' '), sup.dept_name, sup.team_name,
       'supervisors', CAST(sup.m AS INTEGER), CAST(sup.cv AS DECIMAL(28,4)), CAST(sup.pv AS DECIMAL(28,4))
FROM sup LEFT JOIN branch_names b ON b.branch_id = sup.branch_id LEFT JOIN area_names a ON a.area_id = sup.area_id
