WITH
-- include days
, queue AS (
    SELECT DATE '2024-03-30' AS summary_date, count(*) AS unresolved_rows,
           count(*) FILTER (retry_count >= 5) AS exhausted_rows
    FROM rejected_ingestion_rows WHERE resolved IS NOT TRUE
)
SELECT summary_date, 'healthy' AS overall_status,
       CASE WHEN unresolved_rows > 0 THEN 'warning' ELSE 'healthy' END AS queue_status, unresolved_rows, exhausted_rows,
       CASE WHEN feeds_success IS NULL THEN 'no_data' ELSE 'healthy' END AS ingestion_status,
       days.* EXCLUDE (summary_date), (SELECT count(*) FROM raw_api_payloads) AS archive_rows
FROM queue LEFT JOIN days USING (summary_date)
