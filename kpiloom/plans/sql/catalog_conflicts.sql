SELECT report_id, count(*) AS listings, list(title ORDER BY catalog_pos) AS titles
FROM report_catalog GROUP BY report_id HAVING count(*) >= 2
