WITH
-- include runs
, wanted AS (
    SELECT feed_name, DATE '2024-03-01' + CAST(unnest(range(30)) AS INTEGER) AS requested_date FROM feed_registry
),
gaps AS (SELECT * FROM wanted ANTI JOIN runs USING (feed_name, requested_date))
SELECT gaps.feed_name, gaps.requested_date, max(runs.requested_date) AS last_attempt_date,
       max(runs.requested_date) FILTER (done) AS last_done_date
FROM gaps LEFT JOIN runs ON runs.feed_name = gaps.feed_name AND runs.requested_date < gaps.requested_date
GROUP BY ALL
