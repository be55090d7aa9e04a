WITH l AS (SELECT line, string_split(line, '##') AS f FROM visit_log),
v AS (SELECT f[1] AS report_id, CAST(f[2] AS TIMESTAMP) AS visited_at, f[3] AS user_id,
             substr(line, length(f[1]) + length(f[2]) + length(f[3]) + 7) AS extra
      FROM l
      WHERE len(f) >= 4 AND regexp_full_match(f[2], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
        AND try_cast(f[2] AS TIMESTAMP) IS NOT NULL AND length(f[3]) > 0),
t AS (SELECT report_id, year(visited_at) = 2025 AS cur,
             CAST(year(visited_at) * 100 + month(visited_at) + CASE WHEN year(visited_at) = 2025 THEN 0 ELSE 100 END AS INTEGER) AS month_key
      FROM v WHERE year(visited_at) IN (2024, 2025))
SELECT report_id, month_key, count(*) FILTER (WHERE cur) AS visits, count(*) FILTER (WHERE NOT cur) AS prior_visits
FROM t GROUP BY ALL
