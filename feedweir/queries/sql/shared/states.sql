-- Each key's row after each of the `applied` batches, which come in one or more numbered sets. A stored row
-- is a first batch that writes everything.
touches AS (
    SELECT set_number, fincode, month, year, batch_id, action, action AS flag, supplied,
           scripcode, open, high, low, close, volume, value,
           bool_or(action = 'D') OVER same_batch AS deleted
    FROM applied
    WINDOW same_batch AS (PARTITION BY set_number, batch_id, fincode, month, year)
    QUALIFY row_number() OVER (same_batch ORDER BY action = 'D', action DESC, row_seq DESC) = 1
    UNION ALL BY NAME
    SELECT *, unnest((SELECT list(set_number) FROM sets)) AS set_number, 'A' AS action, true AS deleted,
           ['scripcode', 'open', 'high', 'low', 'close', 'volume', 'value'] AS supplied
    FROM monthlyprice
),
states AS (
    SELECT set_number, fincode, month, year, batch_id, deleted, action <> 'D' AS present,
           (last_value(CASE WHEN action <> 'D' AND 'scripcode' IN supplied THEN [scripcode] WHEN deleted THEN [NULL] END
                       IGNORE NULLS) OVER so_far)[1] AS scripcode,
           (last_value(CASE WHEN action <> 'D' AND 'open' IN supplied THEN [open] WHEN deleted THEN [NULL] END
                       IGNORE NULLS) OVER so_far)[1] AS open,
           (last_value(CASE WHEN action <> 'D' AND 'high' IN supplied THEN [high] WHEN deleted THEN [NULL] END
                       IGNORE NULLS) OVER so_far)[1] AS high,
           (last_value(CASE WHEN action <> 'D' AND 'low' IN supplied THEN [low] WHEN deleted THEN [NULL] END
                       IGNORE NULLS) OVER so_far)[1] AS low,
           (last_value(CASE WHEN action <> 'D' AND 'close' IN supplied THEN [close] WHEN deleted THEN [NULL] END
                       IGNORE NULLS) OVER so_far)[1] AS close,
           (last_value(CASE WHEN action <> 'D' AND 'volume' IN supplied THEN [volume] WHEN deleted THEN [NULL] END
                       IGNORE NULLS) OVER so_far)[1] AS volume,
           (last_value(CASE WHEN action <> 'D' AND 'value' IN supplied THEN [value] WHEN deleted THEN [NULL] END
                       IGNORE NULLS) OVER so_far)[1] AS value,
           CASE WHEN action <> 'D' THEN flag END AS flag
    FROM touches
    WINDOW so_far AS (PARTITION BY set_number, fincode, month, year ORDER BY batch_id NULLS FIRST)
),
steps AS (
    SELECT *, row(present, scripcode, open, high, low, close, volume, value, flag) AS state,
           coalesce(lag(present) OVER so_far, false) AS was_present,
           (present OR was_present) AND state IS DISTINCT FROM lag(state) OVER so_far AS differs
    FROM states
    WINDOW so_far AS (PARTITION BY set_number, fincode, month, year ORDER BY batch_id NULLS FIRST)
),
last_states AS (
    SELECT * FROM steps
    QUALIFY row_number() OVER (PARTITION BY set_number, fincode, month, year ORDER BY batch_id DESC NULLS LAST) = 1
)
