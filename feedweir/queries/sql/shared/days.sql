-- include runs
, days AS (
    SELECT requested_date AS summary_date,
           count(*) FILTER (done) AS feeds_success, count(*) FILTER (failed) AS feeds_failed,
           CAST(coalesce(sum(rows_received), 0) AS BIGINT) AS rows_received,
           CAST(coalesce(sum(rows_upserted), 0) AS BIGINT) AS rows_upserted,
           CAST(coalesce(sum(rows_deleted), 0) AS BIGINT) AS rows_deleted,
           CAST(coalesce(sum(rows_rejected), 0) AS BIGINT) AS rows_rejected,
           CAST(coalesce(sum(duration_seconds), 0) AS BIGINT) AS total_duration_seconds
    FROM runs GROUP BY requested_date
)
