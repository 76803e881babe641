SELECT CAST(row_number() OVER (ORDER BY finished_at DESC NULLS FIRST, run_id DESC) AS INTEGER) AS position,
       run_id, feed_name, requested_date, status, rows_received, rows_rejected,
       CASE WHEN error_message <> '' THEN substring(error_message, 1, 50) || '...' ELSE '-' END AS short_error
FROM ingestion_runs QUALIFY position <= 10
