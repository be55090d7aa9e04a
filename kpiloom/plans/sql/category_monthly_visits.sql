WITH l AS (SELECT line, string_split(line, '##') AS f FROM visit_log),
v AS (SELECT f[1] AS report_id, CAST(f[2] AS TIMESTAMP) AS visited_at
      FROM l
      WHERE len(f) >= 4 AND regexp_full_match(f[2], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
        AND try_cast(f[2] AS TIMESTAMP) IS NOT NULL AND length(f[3]) > 0),
m AS (SELECT DISTINCT r.category_pos, r.category, c.report_id
      FROM report_catalog c JOIN category_rules r ON contains(c.report_id || '##' || coalesce(c.title, ''), r.keyword)),
pr AS (SELECT report_id, CAST(year(visited_at) * 100 + month(visited_at) AS INTEGER) AS month_key, count(*) AS visits
       FROM v GROUP BY ALL)
SELECT m.category_pos, m.category, pr.month_key, sum(pr.visits) AS visits, count(*) AS reports
FROM pr JOIN m ON m.report_id = pr.report_id
GROUP BY ALL
