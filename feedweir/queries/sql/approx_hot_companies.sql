SELECT fincode, count(*) AS estimated_rows, (SELECT count(fincode) FROM price_changes) AS total_rows
FROM price_changes WHERE fincode IS NOT NULL GROUP BY fincode
HAVING count(*) * 10000 >= 15 * (SELECT count(fincode) FROM price_changes)
