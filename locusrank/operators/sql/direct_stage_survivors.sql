SELECT loci, gene, rf_score, direct_ppi_count, secondary_ppi_count,
       count(*) OVER (PARTITION BY loci) AS survivors, survivors = 1 AS resolved
FROM ($listed_decisions) WHERE tier = 3 AND most_direct
