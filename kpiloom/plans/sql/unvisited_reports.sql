SELECT catalog_pos, report_id, title FROM report_catalog
WHERE report_id NOT IN (SELECT split_part(line, '##', 1) FROM visit_log WHERE contains(line, '##'))
