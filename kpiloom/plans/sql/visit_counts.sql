SELECT split_part(line, '##', 1) AS report_id, count(*) AS visits
FROM visit_log WHERE contains(line, '2025') GROUP BY 1
