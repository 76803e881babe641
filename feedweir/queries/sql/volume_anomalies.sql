WITH loads AS (SELECT * FROM ingestion_runs WHERE status = 'SUCCESS' AND rows_received IS NOT NULL),
baselines AS (
    SELECT days.feed_name, days.requested_date, count(*) AS baseline_runs, median(rows_received) AS median_rows
    FROM (SELECT DISTINCT feed_name, requested_date FROM loads) AS days
    JOIN loads ON loads.feed_name = days.feed_name AND days.requested_date - loads.requested_date BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT run_id, feed_name, rows_received, baseline_runs, median_rows,
       CASE WHEN rows_received > median_rows THEN 'high' ELSE 'low' END AS direction
FROM loads JOIN baselines USING (feed_name, requested_date)
WHERE baseline_runs >= 3 AND (rows_received > 5 * median_rows OR 5 * rows_received < median_rows)
