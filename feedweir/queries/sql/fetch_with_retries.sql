WITH scripted AS (
    SELECT *, len(faults) >= 3 OR coalesce(http_status, 0) IN (0, 429, 500, 502, 503, 504) AS gave_up
    FROM feed_deliveries
)
SELECT delivery_id, CAST(CASE WHEN gave_up THEN 3 ELSE len(faults) + 1 END AS INTEGER) AS tries,
       [0, 2, 7][tries] AS waited_seconds,
       nullif(CASE WHEN len(faults) >= 3 THEN faults[3] ELSE http_status END, 0) AS last_status,
       CASE WHEN gave_up THEN 'gave_up' WHEN http_status = 200 THEN 'ok' WHEN http_status = 204 THEN 'no_content'
            WHEN http_status IN (403, 404) THEN 'api_error' ELSE 'unexpected' END AS outcome,
       CASE WHEN outcome = 'ok' THEN length(body) END AS body_length
FROM scripted
