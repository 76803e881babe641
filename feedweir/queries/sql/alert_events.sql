WITH of_runs AS (
    SELECT *, 'API Error' AS title, CAST(http_status AS VARCHAR) AS detail
    FROM ingestion_runs WHERE status = 'API_ERROR'
    UNION ALL
    SELECT *, CASE WHEN payload_hash IS NULL THEN 'Feed Failure' ELSE 'Validation Failed' END, error_message
    FROM ingestion_runs WHERE status = 'FAILED'
    UNION ALL
    SELECT *, 'Rows Rejected', CAST(rows_rejected AS VARCHAR)
    FROM ingestion_runs WHERE status = 'SUCCESS' AND rows_rejected > 0
)
SELECT 'run' AS origin, run_id AS origin_id, feed_name, title, detail, finished_at AS raised_at FROM of_runs
UNION ALL
SELECT 'queue', reject_id, feed_name, 'Max Retries Exceeded', reason, last_retry_at
FROM rejected_ingestion_rows WHERE resolved IS NOT TRUE AND retry_count >= 5
