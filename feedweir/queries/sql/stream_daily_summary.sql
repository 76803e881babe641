WITH
-- include days
SELECT * FROM days
