-- The distinct winning loci and genes among `candidates`, given `counts`.
SELECT loci, gene, max(rf_score) AS rf_score, tier, direct_ppi_count, secondary_ppi_count
FROM ($decisions) WHERE wins GROUP BY ALL
