-- For every fiftieth embedding, the five others with the highest inner product, by scoring every pair.
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
),
scored AS (
    SELECT
        queries.vec_id AS query_id,
        others.vec_id,
        coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(queries.vector, others.vector)]), 0)::BIGINT AS score
    FROM vectors AS queries
    JOIN vectors AS others ON others.vec_id <> queries.vec_id
    WHERE queries.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
