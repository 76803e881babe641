-- The bytes of each sequence in `given_ids`. Hex digits carry them, since one token may hold half a character.
SELECT sequence, unhex(string_agg(digits, '' ORDER BY place)) AS decoded, count(*) = count(digits) AS known
FROM given_ids
LEFT JOIN vocabulary USING (id)
GROUP BY sequence
