WITH
-- include cleaned
, overall AS (
    SELECT * FROM winners
    QUALIFY row_number() OVER (PARTITION BY fincode, month, year ORDER BY action DESC, batch_id DESC) = 1
)
SELECT fincode, month, year, old.scripcode, old.open, old.high, old.low,
       new.close, new.volume, new.value, action AS flag
FROM overall AS new LEFT JOIN monthlyprice AS old USING (fincode, month, year)
UNION ALL
SELECT * FROM monthlyprice ANTI JOIN overall USING (fincode, month, year)
