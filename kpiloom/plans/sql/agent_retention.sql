WITH m AS (SELECT d::DATE AS first_day, last_day(d::DATE) AS last_day
           FROM range(DATE '1970-01-01', DATE '2025-07-01', INTERVAL 1 MONTH) r(d) WHERE last_day(d::DATE) <= DATE '2025-06-15'),
hired AS (SELECT trim(channel, ' ') AS channel, first_day, leave_date
          FROM agent_roster JOIN m ON hire_date BETWEEN first_day AND last_day)
SELECT channel, year(h.first_day) * 100 + month(h.first_day) AS hire_month, datediff('month', h.first_day, m.first_day) AS months,
       count(*) AS hired, count(*) FILTER (WHERE leave_date IS NULL OR leave_date >= m.last_day) AS remaining,
       count(*) FILTER (WHERE leave_date IS NULL OR leave_date >= m.last_day) / count(*) AS retention
FROM hired h JOIN m ON m.first_day >= h.first_day
GROUP BY ALL
