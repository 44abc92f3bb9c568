WITH counts AS ($listed_counts),
trials AS (SELECT *, unnest(range(21)) AS trial FROM ($distinct_candidates)),
errors AS (
    SELECT *, 0.05 * (2 * CAST('0x' || md5(concat_ws('|', trial, gene))[:8] AS BIGINT) / 4294967296 - 1) AS error
    FROM trials),
candidates AS (
    SELECT {'trial': trial, 'number': loci} AS loci, gene, rf_score + if(trial = 0, 0, error) AS rf_score FROM errors)
SELECT number AS loci, gene, bool_or(trial = 0) AS wins_normally, count(*) FILTER (trial > 0) / 20 AS win_share
FROM (SELECT loci.*, gene FROM ($winning_places)) GROUP BY ALL
