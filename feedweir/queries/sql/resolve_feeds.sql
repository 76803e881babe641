WITH
-- include stored
SELECT feed_name, count(*) AS deliveries, table_name
FROM feed_deliveries LEFT JOIN stored ON lower(feed_name) = table_name GROUP BY ALL
