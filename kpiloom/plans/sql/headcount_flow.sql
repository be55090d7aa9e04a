WITH r AS (SELECT trim(channel, ' ') AS channel, branch_id, area_id, dept_leader_id, team_leader_id,
                  hire_date, leave_date FROM agent_roster),
g AS (SELECT channel, branch_id, area_id, dept_leader_id, team_leader_id,
             count(*) FILTER (WHERE hire_date <= DATE '2025-06-01' AND (leave_date IS NULL OR leave_date >= DATE '2025-06-01')) AS opening,
             count(*) FILTER (WHERE hire_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30') AS joiners,
             count(*) FILTER (WHERE hire_date IS NOT NULL AND leave_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30') AS leavers,
             count(*) FILTER (WHERE hire_date <= DATE '2025-06-30' AND (leave_date IS NULL OR leave_date >= DATE '2025-06-30')) AS closing
      FROM r GROUP BY ALL)
SELECT * FROM g WHERE opening + joiners + leavers + closing > 0
