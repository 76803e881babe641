SELECT reject_id, feed_name, reason, coalesce(retry_count, 0) AS retry_count,
       coalesce(retry_count, 0) >= 5 AS exhausted,
       CAST(DATE '2024-03-30' - CAST(created_at AS DATE) AS INTEGER) AS age_days
FROM rejected_ingestion_rows WHERE resolved IS NOT TRUE
