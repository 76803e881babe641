WITH
-- include stored
, judged AS (
    SELECT *, len(faults) >= 3 OR http_status IS NULL AS unanswered,
           CASE WHEN lower(feed_name) NOT IN (SELECT table_name FROM stored) THEN 'TABLE_NOT_FOUND'
                WHEN unanswered OR http_status NOT IN (200, 204, 403, 404) THEN 'FAILED'
                WHEN http_status = 204 THEN 'NO_CONTENT' WHEN http_status <> 200 THEN 'API_ERROR' END AS outcome
    FROM feed_deliveries
    QUALIFY row_number() OVER (
        PARTITION BY feed_name, requested_date, execution_context, execution_window
        ORDER BY received_at DESC, delivery_id DESC
    ) = 1
),
ended AS (SELECT * FROM judged WHERE outcome IS NOT NULL)
SELECT * EXCLUDE (run_id), false AS recorded
FROM ingestion_runs ANTI JOIN ended USING (feed_name, requested_date, execution_context, execution_window)
UNION ALL BY NAME
SELECT feed_name, requested_date, execution_context, execution_window, outcome AS status,
       CASE WHEN outcome IN ('NO_CONTENT', 'API_ERROR') THEN ended.http_status END AS http_status,
       0 AS rows_received, 0 AS rows_upserted, 0 AS rows_deleted, 0 AS rows_rejected, 0 AS duration_seconds,
       CASE WHEN outcome = 'TABLE_NOT_FOUND' THEN 'No stored table for feed ' || feed_name
            WHEN unanswered THEN 'No answer in 3 tries'
            WHEN outcome = 'FAILED' THEN 'Unexpected HTTP status ' || ended.http_status
            WHEN outcome = 'API_ERROR' THEN 'The source answered HTTP ' || ended.http_status END AS error_message,
       CASE WHEN run_id IS NULL THEN received_at ELSE started_at END AS started_at, received_at AS finished_at,
       true AS recorded
FROM ended LEFT JOIN ingestion_runs USING (feed_name, requested_date, execution_context, execution_window)
