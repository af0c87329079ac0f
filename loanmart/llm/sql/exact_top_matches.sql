WITH usable AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS grid
    FROM embeddings
    WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
), scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id,
           list_inner_product(asked.grid, other.grid)::BIGINT AS score
    FROM usable asked JOIN usable other ON other.vec_id <> asked.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
