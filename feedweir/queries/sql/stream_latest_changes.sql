WITH
-- include cleaned
SELECT fincode, month, year, scripcode, open, high, low, close, volume, value, action AS flag, batch_id, row_seq
FROM cleaned WHERE complete AND action IN ('A', 'O', 'D')
QUALIFY row_number() OVER (
    PARTITION BY fincode, month, year ORDER BY batch_id DESC, action = 'D', action DESC, row_seq DESC
) = 1
