WITH
-- include runs
, asked AS (SELECT DISTINCT feed_name, requested_date, execution_context, execution_window FROM feed_deliveries),
reopened AS (SELECT run_id FROM runs
             SEMI JOIN asked USING (feed_name, requested_date, execution_context, execution_window)
             WHERE NOT done)
SELECT * EXCLUDE (run_id), false AS claimed FROM ingestion_runs ANTI JOIN reopened USING (run_id)
UNION ALL BY NAME
SELECT * EXCLUDE (run_id, finished_at) REPLACE ('STARTED' AS status, TIMESTAMP '2024-03-31' AS started_at),
       true AS claimed
FROM ingestion_runs SEMI JOIN reopened USING (run_id)
UNION ALL BY NAME
SELECT *, 'STARTED' AS status, 0 AS rows_received, 0 AS rows_upserted, 0 AS rows_deleted, 0 AS rows_rejected,
       0 AS duration_seconds, TIMESTAMP '2024-03-31' AS started_at, true AS claimed
FROM asked ANTI JOIN ingestion_runs USING (feed_name, requested_date, execution_context, execution_window)
