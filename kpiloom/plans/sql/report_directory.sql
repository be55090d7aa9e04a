WITH c AS (SELECT split_part(line, '##', 1) AS report_id, count(*) AS visits
           FROM visit_log WHERE contains(line, '2025') GROUP BY 1),
u AS (SELECT r.catalog_pos, r.report_id, r.title, c.visits FROM report_catalog r JOIN c ON c.report_id = r.report_id),
e AS (SELECT r.category_pos, r.category, r.keyword_pos, r.keyword, u.catalog_pos, u.report_id, u.title, u.visits
      FROM u JOIN category_rules r
        ON contains(u.report_id || '##' || coalesce(u.title, '') || '##' || CAST(u.visits AS VARCHAR), r.keyword)),
cats AS (SELECT DISTINCT category_pos, category FROM category_rules),
allr AS (SELECT * FROM e
         UNION ALL
         SELECT category_pos, category, NULL, NULL, NULL, NULL, NULL, NULL FROM cats
         WHERE category_pos NOT IN (SELECT category_pos FROM e))
SELECT CAST(row_number() OVER (ORDER BY category_pos, keyword_pos NULLS FIRST, catalog_pos NULLS FIRST) AS INTEGER) AS entry_pos,
       category_pos, category, keyword_pos, keyword, catalog_pos, report_id, title, visits,
       CASE WHEN report_id IS NOT NULL THEN 'frameset?__report=report/' || report_id || '.rptdesign' END AS href,
       CASE WHEN report_id IS NOT NULL THEN coalesce(title, '') || ' (visits: ' || CAST(visits AS VARCHAR) || ')' END AS label
FROM allr
