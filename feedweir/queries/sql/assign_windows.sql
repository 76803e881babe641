WITH
-- include slots
, arrivals AS (SELECT *, received_at + INTERVAL 330 MINUTE AS local_time FROM raw_api_payloads),
matched AS (
    SELECT payload_id, label AS window_label, CAST(local_time - time_of_day AS DATE) AS slot_date,
           (epoch_us(local_time) - epoch_us(slot_date + time_of_day)) // 1000000 AS delay_seconds
    FROM arrivals LEFT JOIN slots ON lower(slots.feed_name) = lower(arrivals.feed_name) AND local_time IS NOT NULL
)
SELECT * FROM matched QUALIFY row_number() OVER (PARTITION BY payload_id ORDER BY delay_seconds) = 1
