WITH
-- include runs
, wanted AS (
    SELECT feed_name, load_rank, DATE '2024-03-24' + CAST(unnest(range(7)) AS INTEGER) AS requested_date
    FROM feed_registry
),
own AS (SELECT * FROM runs WHERE execution_context = 'backfill' AND execution_window = 'daily'),
finished AS (SELECT feed_name, requested_date, count(*) AS done_runs FROM runs WHERE done GROUP BY ALL)
SELECT feed_name, requested_date, CAST(row_number() OVER (ORDER BY requested_date, load_rank) AS INTEGER) AS position,
       strftime(requested_date, '%d%m%Y') AS date_text, status AS prior_status, coalesce(done_runs, 0) AS done_elsewhere
FROM wanted LEFT JOIN own USING (feed_name, requested_date) LEFT JOIN finished USING (feed_name, requested_date)
WHERE done IS NOT TRUE
