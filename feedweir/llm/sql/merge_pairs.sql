-- Byte-pair encoding of `new_bytes`, which has a row for each byte of each word.
-- Every step contracts each word's leftmost pair of least rank. A word without a ranked pair is finished.
WITH RECURSIVE tokens (word, place, id, next_id, finished) AS (
    SELECT word, place, id, next_id, false FROM new_bytes
    UNION ALL (
        WITH best AS (
            SELECT word, min((merges.rank::BIGINT << 32) + place) AS pair
            FROM tokens
            JOIN merges ON merges.left_id = tokens.id AND merges.right_id = tokens.next_id
            GROUP BY word
        ),
        marked AS (
            SELECT tokens.*, (pair >> 32)::INTEGER AS merged, (pair & 4294967295)::INTEGER AS merged_at
            FROM tokens
            LEFT JOIN best USING (word)
            WHERE NOT finished
        )
        -- The pair's left row goes, and its right row becomes the merged token.
        SELECT
            word,
            if(place > merged_at, place - 1, place),
            if(place = merged_at + 1, merged, id),
            if(place = merged_at - 1, merged, next_id),
            merged IS NULL
        FROM marked
        WHERE place IS DISTINCT FROM merged_at
    )
)
SELECT word, id FROM tokens WHERE finished ORDER BY word, place
