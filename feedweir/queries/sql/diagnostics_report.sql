WITH
-- include runs
, sections AS (
    SELECT 'failures' AS section, row_number() OVER (ORDER BY finished_at DESC NULLS FIRST, run_id DESC) AS position,
           run_id, feed_name, requested_date, status, coalesce(nullif(error_message, ''), 'No error message') AS detail
    FROM runs WHERE failed QUALIFY position <= 10
    UNION ALL BY NAME
    SELECT 'statuses' AS section, row_number() OVER (ORDER BY count(*) DESC, status) AS position,
           status, count(*) AS runs
    FROM ingestion_runs GROUP BY status
    UNION ALL BY NAME
    SELECT 'integrity' AS section, row_number() OVER (ORDER BY finished_at DESC NULLS FIRST, run_id DESC) AS position,
           run_id, feed_name, requested_date, rows_received, rows_deleted, rows_rejected
    FROM runs WHERE rows_rejected > 0 OR (rows_received > 50 AND 5 * rows_deleted > 2 * rows_received)
    QUALIFY position <= 5
    UNION ALL BY NAME
    SELECT 'gaps' AS section, row_number() OVER (ORDER BY load_rank) AS position, feed_name
    FROM feed_registry WHERE feed_name NOT IN (SELECT feed_name FROM runs WHERE requested_date = DATE '2024-03-30')
)
SELECT * REPLACE (CAST(position AS INTEGER) AS position) FROM sections
