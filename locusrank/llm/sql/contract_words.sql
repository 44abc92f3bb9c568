-- A row is one token of a word, from byte `start` to byte `stop`. Each step contracts, in every word, the leftmost
-- pair of lowest rank: its left row goes, and its right row takes over both. A word without a pair is done.
WITH RECURSIVE tokens(word, start, stop, token, next_token, done) AS (
    SELECT word, start, start + 1, token, next_token, false FROM single_bytes
    UNION ALL
    SELECT
        tokens.word,
        CASE WHEN tokens.start = pair.middle THEN pair.start ELSE tokens.start END,
        tokens.stop,
        CASE WHEN tokens.start = pair.middle THEN pair.rank ELSE tokens.token END,
        CASE WHEN tokens.stop = pair.start THEN pair.rank ELSE tokens.next_token END,
        pair.word IS NULL
    FROM tokens
    LEFT JOIN (
        SELECT word, (by_start >> 32)::INTEGER AS rank, (by_start & 2147483647)::INTEGER AS start,
            (by_stop & 2147483647)::INTEGER AS middle
        FROM (
            SELECT word, min((rank::BIGINT << 32) | start) AS by_start, min((rank::BIGINT << 32) | stop) AS by_stop
            FROM tokens JOIN merges USING (token, next_token)
            WHERE NOT done
            GROUP BY word
        )
    ) AS pair ON pair.word = tokens.word
    WHERE NOT tokens.done AND tokens.start IS DISTINCT FROM pair.start
)
SELECT word, token FROM tokens WHERE done ORDER BY word, start
