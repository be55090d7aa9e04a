WITH l AS (SELECT line, string_split(line, '##') AS f FROM visit_log),
v AS (SELECT DISTINCT f[1] AS report_id, f[3] AS user_id FROM l
      WHERE len(f) >= 4 AND regexp_full_match(f[2], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
        AND try_cast(f[2] AS TIMESTAMP) IS NOT NULL AND length(f[3]) > 0
        AND f[1] IN (SELECT report_id FROM report_catalog)),
n AS (SELECT report_id, count(*) AS users FROM v GROUP BY ALL),
s AS (SELECT a.report_id, b.report_id AS related_id, count(*) AS shared_users
      FROM v a JOIN v b ON a.user_id = b.user_id AND a.report_id != b.report_id GROUP BY ALL)
SELECT report_id, row_number() OVER (PARTITION BY report_id ORDER BY overlap DESC, shared_users DESC, related_id) AS rank,
       related_id, shared_users, overlap
FROM (SELECT s.*, shared_users / (x.users + y.users - shared_users) AS overlap
      FROM s JOIN n x ON x.report_id = s.report_id JOIN n y ON y.report_id = s.related_id)
QUALIFY rank <= 5
