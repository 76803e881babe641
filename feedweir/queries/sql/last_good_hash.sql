SELECT feed_name, run_id, payload_hash, requested_date, finished_at
FROM ingestion_runs WHERE status IN ('SUCCESS', 'SKIPPED_SAME_DATA') AND payload_hash IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY feed_name ORDER BY finished_at DESC NULLS FIRST, run_id DESC) = 1
