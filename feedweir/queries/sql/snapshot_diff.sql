WITH
-- include cleaned
, sets AS (SELECT * FROM (VALUES (1, TIMESTAMP '2024-03-16'), (2, TIMESTAMP '2024-03-31')) AS t(set_number, moment)),
applied AS (SELECT * FROM acting JOIN sets ON completed_at < moment),
-- include states
, earlier AS (SELECT * FROM last_states WHERE set_number = 1 AND present),
later AS (SELECT * FROM last_states WHERE set_number = 2 AND present),
differences AS (
    SELECT later.*, CASE WHEN earlier.present THEN 'update' ELSE 'insert' END AS change_type
    FROM later LEFT JOIN earlier USING (fincode, month, year) WHERE later.state IS DISTINCT FROM earlier.state
    UNION ALL
    SELECT *, 'delete' FROM earlier ANTI JOIN later USING (fincode, month, year)
)
SELECT fincode, month, year, scripcode, open, high, low, close, volume, value, flag, change_type FROM differences
