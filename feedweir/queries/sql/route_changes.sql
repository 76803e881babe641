WITH
-- include cleaned
SELECT batch_id,
       CASE WHEN fincode IS NULL OR fincode NOT IN (SELECT fincode FROM company_master) THEN 'parked'
            WHEN action IN ('A', 'O') THEN 'upsert' WHEN action = 'D' THEN 'delete' ELSE 'ignored' END AS route,
       count(*) AS row_count, count(DISTINCT fincode) AS companies
FROM cleaned GROUP BY batch_id, route
