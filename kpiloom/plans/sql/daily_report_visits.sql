WITH l AS (SELECT line, string_split(line, '##') AS f FROM visit_log),
v AS (SELECT f[1] AS report_id, CAST(f[2] AS TIMESTAMP) AS visited_at, f[3] AS user_id,
             substr(line, length(f[1]) + length(f[2]) + length(f[3]) + 7) AS extra
      FROM l
      WHERE len(f) >= 4 AND regexp_full_match(f[2], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
        AND try_cast(f[2] AS TIMESTAMP) IS NOT NULL AND length(f[3]) > 0)
SELECT report_id, CAST(visited_at AS DATE) AS visit_date, count(*) AS visits, count(DISTINCT user_id) AS users
FROM v GROUP BY ALL
