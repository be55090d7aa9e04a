SELECT catalog_pos, report_id, nullif(trim(title, ' '), '') AS title FROM report_catalog
QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY nullif(trim(title, ' '), '') IS NULL, catalog_pos) = 1
