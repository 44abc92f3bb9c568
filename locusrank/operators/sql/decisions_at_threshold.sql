-- Every row of `candidates` with its tier and fate, given `counts` and the SD multiplier in `half_deviations`.
WITH counted AS (
    SELECT c.*, coalesce(direct_ppi_count, 0) AS direct_ppi_count,
           coalesce(secondary_ppi_count, 0) AS secondary_ppi_count, CAST(round(rf_score * 1e9) AS HUGEINT) AS x
    FROM candidates c LEFT JOIN counts n ON c.gene IS NOT DISTINCT FROM n.gene),
centred AS (
    SELECT *, count(*) OVER locus AS size, count(x) OVER locus AS m, m * x - sum(x) OVER locus AS gap,
           m * sum(x * x) OVER locus - sum(x) OVER locus * sum(x) OVER locus AS spread
    FROM counted WINDOW locus AS (PARTITION BY loci)),
tested AS (
    SELECT *, size = 1
              OR gap > 0 AND 4 * gap * gap * (m - 1) > (SELECT k * k FROM half_deviations) * m * spread AS clear
    FROM centred),
pooled AS (
    SELECT *, CASE WHEN bool_or(clear) OVER locus THEN 1
                   WHEN count(*) FILTER (gap > 0) OVER locus = 1 THEN 2
                   WHEN m > 0 THEN 3 END AS tier,
           coalesce(CASE tier WHEN 1 THEN clear WHEN 2 THEN gap > 0 ELSE gap >= 0 END, false) AS in_pool
    FROM tested WINDOW locus AS (PARTITION BY loci))
SELECT * EXCLUDE (x, size, m, gap, spread, clear),
       in_pool AND rank() OVER (pool ORDER BY direct_ppi_count DESC) = 1 AS most_direct,
       in_pool AND rank() OVER (pool ORDER BY direct_ppi_count DESC, secondary_ppi_count DESC) = 1 AS wins
FROM pooled WINDOW pool AS (PARTITION BY loci, in_pool)
