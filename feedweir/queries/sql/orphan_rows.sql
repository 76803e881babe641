SELECT batch_id, row_seq, requested_date, fincode, month, year, scripcode, open, high, low, close, volume, value, flag
FROM price_changes ANTI JOIN company_master USING (fincode)
