WITH
-- include cleaned
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS total_rows,
       count(*) FILTER (action IN ('A', 'O')) AS upsert_rows, count(*) FILTER (action = 'D') AS delete_rows,
       total_rows > 50 AND 5 * delete_rows > 2 * total_rows AS alarm
FROM (SELECT DISTINCT batch_id, row_seq, received_at, action FROM cleaned) GROUP BY hour_start
