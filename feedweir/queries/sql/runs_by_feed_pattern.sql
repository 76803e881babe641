SELECT run_id, row_number() OVER (ORDER BY feed_name, run_id) AS position, feed_name, status,
       coalesce(nullif(error_message, ''), 'Handled Gracefully') AS observation
FROM ingestion_runs WHERE feed_name LIKE 'Finance_%'
