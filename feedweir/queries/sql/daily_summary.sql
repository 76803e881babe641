WITH
-- include days
, calendar AS (SELECT DATE '2024-03-01' + CAST(range AS INTEGER) AS summary_date FROM range(31))
SELECT summary_date, CAST(row_number() OVER (ORDER BY summary_date DESC) AS INTEGER) AS position,
       coalesce(feeds_success, 0) AS feeds_success,
       coalesce(feeds_failed, 0) AS feeds_failed,
       coalesce(rows_received, 0) AS rows_received,
       coalesce(rows_upserted, 0) AS rows_upserted,
       coalesce(rows_deleted, 0) AS rows_deleted,
       coalesce(rows_rejected, 0) AS rows_rejected,
       coalesce(total_duration_seconds, 0) AS total_duration_seconds
FROM days FULL JOIN calendar USING (summary_date)
