WITH
-- include cleaned
SELECT * FROM monthlyprice
UNION ALL BY NAME
(SELECT fincode, month, year FROM winners EXCEPT SELECT fincode, month, year FROM monthlyprice)
