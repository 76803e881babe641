WITH
-- include all_batches
, received AS (
    SELECT batch_id, count(*) AS total, count(*) FILTER (action = 'D' AND company.fincode IS NOT NULL) AS deletes,
           count(*) FILTER (company.fincode IS NULL) AS orphans
    FROM cleaned JOIN batches USING (batch_id) LEFT JOIN company_master AS company ON company.fincode = cleaned.fincode
    WHERE NOT refused GROUP BY batch_id
),
upserted AS (SELECT batch_id, count(*) AS upserts FROM steps WHERE present AND (deleted OR differs) GROUP BY batch_id)
SELECT batch_id, refused, coalesce(total, 0) AS rows_received, coalesce(upserts, 0) AS rows_upserted,
       coalesce(deletes, 0) AS rows_deleted, coalesce(orphans, 0) AS rows_rejected
FROM batches LEFT JOIN received USING (batch_id) LEFT JOIN upserted USING (batch_id)
