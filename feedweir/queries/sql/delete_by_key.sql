WITH
-- include cleaned
SELECT * FROM monthlyprice ANTI JOIN (SELECT * FROM cleaned WHERE action = 'D') USING (fincode, month, year)
