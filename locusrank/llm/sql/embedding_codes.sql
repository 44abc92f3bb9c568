WITH kept AS MATERIALIZED (
    FROM embeddings WHERE len(list_filter(embedding, lambda value: isfinite(value))) = len(embedding)
), cut AS (
    SELECT vec_id, embedding, unnest(range(16)) AS part,
        (SELECT greatest(1, (max(len(embedding)) + 15) // 16) FROM kept) AS size
    FROM kept
), parts AS MATERIALIZED (
    SELECT vec_id, part,
        [coalesce(floor(256 * embedding[part * size + place]::DOUBLE), 0)::BIGINT
         FOR place IN range(1, size + 1)] AS steps
    FROM cut
), seeds AS (
    SELECT part, row_number() OVER (PARTITION BY part ORDER BY vec_id) - 1 AS entry, steps AS centre
    FROM parts QUALIFY entry < 64
), once AS MATERIALIZED (WITH codebooks AS (FROM seeds) FROM ($moved_entries)),
twice AS MATERIALIZED (WITH codebooks AS (FROM once) FROM ($moved_entries)),
coded AS (
    WITH codebooks AS (FROM twice)
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error
    FROM ($nearest_entries) GROUP BY vec_id
)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(array_to_string(centre, ','), ',' ORDER BY part, entry)) FROM twice) AS codebooks_sha256
FROM coded JOIN kept USING (vec_id)
