WITH c AS (SELECT split_part(line, '##', 1) AS report_id, count(*) AS visits
           FROM visit_log WHERE contains(line, '2025') GROUP BY 1),
u AS (SELECT r.report_id, c.visits, r.report_id || '##' || coalesce(r.title, '') || '##' || CAST(c.visits AS VARCHAR) AS line
      FROM report_catalog r JOIN c ON c.report_id = r.report_id),
t AS (SELECT *, EXISTS (SELECT 1 FROM category_rules r WHERE contains(u.line, r.keyword)) AS listed FROM u),
w AS (SELECT DISTINCT unnest(string_split(report_id, '_')) AS word FROM t WHERE NOT listed)
SELECT word, count(*) FILTER (NOT listed) AS gained, CAST(sum(visits) FILTER (NOT listed) AS BIGINT) AS gained_visits,
       count(*) FILTER (listed) AS also_listed
FROM w JOIN t ON contains(t.line, w.word) WHERE word != '' GROUP BY word
