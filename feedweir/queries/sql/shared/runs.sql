-- The ledger with the class of each status.
runs AS (
    SELECT *, status IN ('SUCCESS', 'NO_CONTENT', 'EMPTY', 'SKIPPED_SAME_DATA') AS done,
           NOT done AND status <> 'STARTED' AS failed,
           status NOT IN ('STARTED', 'SKIPPED_CIRCUIT_BREAKER') AS attempted
    FROM ingestion_runs
)
