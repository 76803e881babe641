WITH
-- include runs
, grouped AS (
    SELECT *, count(*) FILTER (done) OVER (PARTITION BY feed_name ORDER BY finished_at NULLS LAST, run_id) AS resets
    FROM runs WHERE attempted
),
streaks AS (
    SELECT *, count(*) FILTER (failed) OVER (
        PARTITION BY feed_name, resets ORDER BY finished_at NULLS LAST, run_id
    ) AS streak
    FROM grouped
)
SELECT run_id, feed_name, streak,
       lag(streak, 1, 0) OVER (PARTITION BY feed_name ORDER BY finished_at NULLS LAST, run_id) >= 3 AS breaker_open
FROM streaks
