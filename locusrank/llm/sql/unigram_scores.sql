-- Every document's tokens, and their log10 probability one by one, learned from the rows of `documents` in `training`.
WITH tokens AS (
    SELECT doc_id, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), '')) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) AS seen FROM tokens SEMI JOIN training USING (doc_id) GROUP BY token
), totals AS (
    SELECT coalesce(sum(seen), 0)::BIGINT AS total, (total + 0.5 * (count(*) + 1))::DOUBLE AS mass FROM counts
)
SELECT doc_id, doc_id NOT IN (FROM training) AS held_out, count(*) AS n_tokens, count(seen) AS n_known,
    (SELECT total FROM totals) AS train_tokens,
    sum(log10((coalesce(seen, 0) + 0.5) / (SELECT mass FROM totals))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id
