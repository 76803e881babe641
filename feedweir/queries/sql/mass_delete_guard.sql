WITH counted AS (
    SELECT batch_id, count(*) AS total_rows, count(*) FILTER (flag = 'D') AS delete_rows FROM price_changes GROUP BY ALL
)
SELECT *, CAST(round_even(100 * delete_rows / total_rows, 0) AS INTEGER) AS delete_percent,
       CASE WHEN 5 * delete_rows <= 2 * total_rows THEN 'clean'
            WHEN total_rows > 50 THEN 'blocked' ELSE 'warning' END AS verdict,
       CASE WHEN verdict = 'blocked' THEN 'warning' ELSE verdict END AS overridden_verdict
FROM counted
