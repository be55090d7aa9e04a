WITH c AS (SELECT split_part(line, '##', 1) AS report_id, count(*) AS visits
           FROM visit_log WHERE contains(line, '2025') GROUP BY 1),
u AS (SELECT r.catalog_pos, r.report_id, r.title, c.visits FROM report_catalog r JOIN c ON c.report_id = r.report_id),
e AS (SELECT DISTINCT r.category_pos, r.category, u.catalog_pos, u.report_id, u.title, u.visits
      FROM u JOIN category_rules r
        ON contains(u.report_id || '##' || coalesce(u.title, '') || '##' || CAST(u.visits AS VARCHAR), r.keyword)),
k AS (SELECT *, row_number() OVER (PARTITION BY category_pos ORDER BY visits DESC, catalog_pos) AS rank FROM e)
SELECT category_pos, category, CAST(rank AS INTEGER) AS rank, catalog_pos, report_id, title, visits FROM k WHERE rank <= 5
