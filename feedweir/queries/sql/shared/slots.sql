-- Every feed's daily slots, in local time.
timetable AS (
    SELECT 'company_master' AS feed_group, printf('company_master_%02d', h) AS label, h, 35 AS m
    FROM unnest([10, 13, 16, 22]) AS t(h)
    UNION ALL SELECT 'results', printf('results_hourly_%02d', range), range, 5 FROM range(9, 24)
    UNION ALL VALUES ('results', 'results_final_23', 23, 30),
                     ('eod', 'eod_primary', 22, 45), ('eod', 'eod_retry', 23, 30)
),
slots AS (
    SELECT feed_name, label, to_minutes(60 * h + m) AS time_of_day FROM feed_registry JOIN timetable USING (feed_group)
)
