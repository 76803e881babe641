WITH
-- include runs
, placed AS (
    SELECT *, count(*) FILTER (done) OVER (PARTITION BY feed_name ORDER BY finished_at DESC, run_id DESC) AS done_since
    FROM runs WHERE attempted AND finished_at IS NOT NULL
)
SELECT feed_name, last(run_id ORDER BY finished_at, run_id) AS last_run_id,
       max(finished_at) FILTER (done) AS last_done_at, count(*) FILTER (done_since = 0) AS streak,
       streak >= 3 AS breaker_open
FROM placed GROUP BY feed_name
