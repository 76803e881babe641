WITH
-- include cleaned
, touches AS (SELECT batch_id, fincode, month, year, max(requested_date) AS requested_date FROM acting GROUP BY ALL),
compared AS (
    SELECT *, max(requested_date) OVER (
        PARTITION BY fincode, month, year ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS newest_date
    FROM touches
)
SELECT *, CAST(newest_date - requested_date AS INTEGER) AS days_behind FROM compared WHERE requested_date < newest_date
