WITH placed AS (SELECT *, row_number() OVER (PARTITION BY batch_id, fincode, month, year) AS nth FROM price_changes)
SELECT batch_id, count(*) AS total_rows, count(*) FILTER (flag IS NULL OR flag NOT IN ('A', 'O', 'D')) AS bad_flags,
       count(*) - count(fincode) AS null_fincode, count(*) - count(month) AS null_month,
       count(*) - count(year) AS null_year,
       count(*) FILTER (nth = 2 AND fincode IS NOT NULL AND month IS NOT NULL AND year IS NOT NULL) AS repeated_keys,
       bad_flags + null_fincode + null_month + null_year = 0 AS valid
FROM placed GROUP BY batch_id
