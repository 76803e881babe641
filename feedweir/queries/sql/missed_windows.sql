WITH
-- include runs
,
-- include slots
SELECT execution_context, requested_date, count(label) FILTER (done) AS done_slots,
       count(label) FILTER (failed) AS failed_slots, count(label) FILTER (status = 'STARTED') AS open_slots,
       (SELECT count(*) FROM slots) - count(label) AS missed_slots,
       count(DISTINCT runs.feed_name) FILTER (done AND label IN ('eod_primary', 'eod_retry'))
           - count(*) FILTER (done AND label = 'eod_primary') AS rescued_feeds
FROM runs LEFT JOIN slots ON slots.feed_name = runs.feed_name AND label = execution_window
WHERE starts_with(execution_context, 'scheduler') GROUP BY execution_context, requested_date
