SELECT loci, gene, rf_score, tier, direct_ppi_count, secondary_ppi_count FROM ($listed_decisions) WHERE wins
