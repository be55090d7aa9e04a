WITH c AS (SELECT split_part(line, '##', 1) AS report_id, count(*) AS visits
           FROM visit_log WHERE contains(line, '2025') GROUP BY 1),
u AS (SELECT r.catalog_pos, r.report_id, r.title, c.visits FROM report_catalog r JOIN c ON c.report_id = r.report_id)
SELECT catalog_pos, report_id, title, visits FROM u
