WITH leads AS (
    SELECT DISTINCT loci, split_part(cp_leadsnp, ':', 1) AS chromosome,
           TRY_CAST(split_part(cp_leadsnp, ':', 2) AS BIGINT) AS position
    FROM scored_genes WHERE loci IS NOT NULL AND regexp_full_match(cp_leadsnp, '[^:]+:[0-9]{1,10}')),
gaps AS (SELECT *, position - lag(position) OVER (PARTITION BY chromosome ORDER BY position) AS gap FROM leads),
numbered AS (
    SELECT *, count(*) FILTER (gap > 500000) OVER (PARTITION BY chromosome ORDER BY position) AS number FROM gaps)
SELECT loci, chromosome, position, min(position) OVER region AS region_start, max(position) OVER region AS region_end,
       count(DISTINCT loci) OVER region AS region_loci
FROM numbered WINDOW region AS (PARTITION BY chromosome, number)
UNION ALL BY NAME
SELECT DISTINCT loci FROM scored_genes ANTI JOIN leads USING (loci) WHERE loci IS NOT NULL
