WITH h AS (SELECT DISTINCT c.catalog_pos, c.report_id, r.category_pos, r.category
           FROM report_catalog c JOIN category_rules r ON contains(c.report_id || '##' || coalesce(c.title, ''), r.keyword))
SELECT catalog_pos, report_id, list(category ORDER BY category_pos) AS categories
FROM h GROUP BY catalog_pos, report_id HAVING count(*) >= 2
