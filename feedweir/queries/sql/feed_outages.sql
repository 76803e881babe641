WITH
-- include runs
, placed AS (
    SELECT *, lead(finished_at) OVER in_order AS next_finish, row_number() OVER in_order AS place,
           row_number() OVER (PARTITION BY feed_name, failed ORDER BY finished_at, run_id) AS place_in_class
    FROM runs WHERE attempted AND finished_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY feed_name ORDER BY finished_at, run_id)
)
SELECT arg_min(run_id, place) AS first_run_id, feed_name, count(*) AS failed_runs,
       count(DISTINCT execution_context) AS callers, min(finished_at) AS first_failed_at,
       max(finished_at) AS last_failed_at, last(next_finish ORDER BY place) AS recovered_at,
       (epoch_us(recovered_at) - epoch_us(first_failed_at)) // 1000000 AS recovery_seconds
FROM placed WHERE failed GROUP BY feed_name, place - place_in_class HAVING count(*) >= 3
