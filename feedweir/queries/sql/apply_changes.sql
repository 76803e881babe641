WITH
-- include all_batches
SELECT fincode, month, year, scripcode, open, high, low, close, volume, value, flag FROM last_states WHERE present
