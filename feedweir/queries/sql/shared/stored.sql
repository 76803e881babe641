-- The names of the feeds that have a table.
stored AS (SELECT lower(feed_name) AS table_name FROM feed_registry WHERE len(table_columns) > 0)
