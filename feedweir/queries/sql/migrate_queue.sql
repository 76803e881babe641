WITH upgraded AS (
    SELECT reject_id, feed_name, requested_date, coalesce(retry_count, 0) AS retry_count,
           coalesce(resolved, false) AS resolved, resolved_at, last_retry_at,
           coalesce(payload_hash, sha256(row_payload)) AS payload_hash
    FROM rejected_ingestion_rows
)
SELECT *, count(*) OVER (PARTITION BY feed_name, requested_date, payload_hash) > 1 AS clashes FROM upgraded
