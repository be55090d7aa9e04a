SELECT * FROM kpi_store WHERE length(CAST(abs(CAST(period_key AS BIGINT)) AS VARCHAR)) <> 8
