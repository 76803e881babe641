SELECT feed_name, count(*) AS runs, regr_intercept(duration_seconds, rows_received) AS base_seconds,
       regr_slope(duration_seconds, rows_received) AS seconds_per_row,
       base_seconds + 50000 * seconds_per_row AS seconds_for_50000
FROM ingestion_runs WHERE status = 'SUCCESS' AND rows_received IS NOT NULL AND duration_seconds IS NOT NULL
GROUP BY feed_name HAVING count(DISTINCT rows_received) > 1
