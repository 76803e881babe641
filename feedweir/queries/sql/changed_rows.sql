WITH
-- include cleaned
, compared AS (
    SELECT batch_id, fincode, month, year, row_seq, old.fincode IS NOT NULL AS is_stored,
           concat_ws(',',
               CASE WHEN 'scripcode' IN supplied AND new.scripcode IS DISTINCT FROM old.scripcode THEN 'scripcode' END,
               CASE WHEN 'open' IN supplied AND new.open IS DISTINCT FROM old.open THEN 'open' END,
               CASE WHEN 'high' IN supplied AND new.high IS DISTINCT FROM old.high THEN 'high' END,
               CASE WHEN 'low' IN supplied AND new.low IS DISTINCT FROM old.low THEN 'low' END,
               CASE WHEN 'close' IN supplied AND new.close IS DISTINCT FROM old.close THEN 'close' END,
               CASE WHEN 'volume' IN supplied AND new.volume IS DISTINCT FROM old.volume THEN 'volume' END,
               CASE WHEN 'value' IN supplied AND new.value IS DISTINCT FROM old.value THEN 'value' END,
               CASE WHEN action IS DISTINCT FROM old.flag THEN 'flag' END) AS differing
    FROM winners AS new JOIN batches USING (batch_id) LEFT JOIN monthlyprice AS old USING (fincode, month, year)
    WHERE new.fincode IN (SELECT fincode FROM company_master)
)
SELECT batch_id, fincode, month, year, row_seq, CASE WHEN is_stored THEN 'update' ELSE 'insert' END AS change_type,
       CASE WHEN is_stored THEN differing END AS changed_columns
FROM compared WHERE NOT is_stored OR differing <> ''
