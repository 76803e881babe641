-- include cleaned
, sets AS (SELECT 1 AS set_number),
applied AS (SELECT 1 AS set_number, * FROM acting),
-- include states
