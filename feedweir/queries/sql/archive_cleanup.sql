WITH judged AS (SELECT *, coalesce(received_at < TIMESTAMP '2024-03-17', false) AS expired FROM raw_api_payloads)
SELECT feed_name, count(*) FILTER (expired) AS purged_rows, count(*) FILTER (NOT expired) AS kept_rows,
       min(received_at) FILTER (NOT expired) AS oldest_kept
FROM judged GROUP BY feed_name
