WITH
-- include cleaned
SELECT batch_id, row_seq, fincode, month, year, scripcode, open, high, low, close, volume, value,
       action AS flag, contenders
FROM winners
