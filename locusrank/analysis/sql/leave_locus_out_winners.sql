WITH neighbours AS ($listed_network), known AS ($known_genes),
homes AS (SELECT gene AS voucher, list([loci]) AS at_loci FROM scored_genes JOIN known USING (gene) GROUP BY gene),
vouched AS (
    SELECT voucher AS neighbour, at_loci, true AS direct FROM homes
    UNION ALL SELECT neighbour, at_loci, false FROM homes JOIN neighbours ON gene = voucher),
pool AS (SELECT loci, gene, tier, bool_or(wins) AS wins_normally FROM ($listed_decisions) WHERE in_pool GROUP BY ALL),
recounted AS (
    SELECT loci, gene, tier, wins_normally,
           count(DISTINCT neighbour) FILTER (direct AND NOT list_contains(at_loci, [loci])) AS direct_ppi_count,
           count(DISTINCT neighbour) FILTER (NOT direct AND NOT list_contains(at_loci, [loci])) AS secondary_ppi_count
    FROM pool LEFT JOIN neighbours USING (gene) LEFT JOIN vouched USING (neighbour) GROUP BY ALL)
SELECT loci, gene, tier, direct_ppi_count, secondary_ppi_count, coalesce(gene IN (FROM known), false) AS known,
       wins_normally
FROM recounted
QUALIFY rank() OVER (PARTITION BY loci ORDER BY direct_ppi_count DESC, secondary_ppi_count DESC) = 1
