SELECT channel, level, kpi, period_key,
       CASE WHEN length(CAST(abs(CAST(period_key AS BIGINT)) AS VARCHAR)) = 8 THEN 'day' ELSE 'month' END AS grain,
       count(*) AS rows, count(*) FILTER (WHERE branch_name = 'TOTAL') AS total_rows,
       min(processed_at) AS first_processed, max(processed_at) AS last_processed
FROM kpi_store GROUP BY channel, level, kpi, period_key
