WITH candidates AS ($distinct_candidates), counts AS ($listed_counts),
runs AS (
    SELECT 0 AS k, * FROM (WITH half_deviations AS (SELECT 0 AS k) FROM ($decisions_at_threshold))
    UNION ALL SELECT 1, * FROM (WITH half_deviations AS (SELECT 1 AS k) FROM ($decisions_at_threshold))
    UNION ALL SELECT 2, * FROM (WITH half_deviations AS (SELECT 2 AS k) FROM ($decisions_at_threshold))
    UNION ALL SELECT 3, * FROM (WITH half_deviations AS (SELECT 3 AS k) FROM ($decisions_at_threshold))
    UNION ALL SELECT 4, * FROM (WITH half_deviations AS (SELECT 4 AS k) FROM ($decisions_at_threshold))),
per_locus AS (
    SELECT k, loci, tier, count(*) AS won, list_sort(list(DISTINCT gene)) AS genes FROM runs WHERE wins GROUP BY ALL)
SELECT run.k / 2 AS sd_multiplier, run.tier, count(*) AS locus_count, CAST(sum(run.won) AS BIGINT) AS winner_rows,
       count(*) FILTER (run.won > 1) AS tied_loci,
       count(*) FILTER (run.genes IS DISTINCT FROM usual.genes) AS changed_loci
FROM per_locus run JOIN per_locus usual ON usual.k = 2 AND run.loci IS NOT DISTINCT FROM usual.loci
GROUP BY ALL
