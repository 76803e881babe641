WITH
-- include all_batches
SELECT batch_id, fincode, month, year, scripcode, open, high, low, close, volume, value, flag,
       CASE WHEN NOT was_present THEN 'insert' WHEN NOT present THEN 'delete' ELSE 'update' END AS change_type,
       row_number() OVER versions AS version, lead(batch_id) OVER versions AS next_batch_id
FROM steps WHERE batch_id IS NOT NULL AND differs
WINDOW versions AS (PARTITION BY fincode, month, year ORDER BY batch_id)
