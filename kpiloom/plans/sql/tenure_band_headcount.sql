WITH r AS (SELECT *, floor(datediff('month', hire_date, DATE '2025-06-01')
                     - CASE WHEN day(DATE '2025-06-01') < day(hire_date) THEN 1 ELSE 0 END) AS months
           FROM agent_roster
           WHERE hire_date <= DATE '2025-06-01' AND (leave_date IS NULL OR leave_date >= DATE '2025-06-01'))
SELECT trim(channel, ' ') AS channel, branch_id, area_id, dept_leader_id, team_leader_id,
       CASE WHEN months < 12 THEN 'under_1' WHEN months < 36 THEN '1_to_3' ELSE '3_plus' END AS tenure_band,
       count(*) AS headcount
FROM r GROUP BY ALL
