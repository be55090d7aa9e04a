SELECT split_part(line, '##', 1) AS report_id, count(*) AS visits
FROM visit_log WHERE contains(line, '##') GROUP BY 1
HAVING split_part(line, '##', 1) NOT IN (SELECT report_id FROM report_catalog)
