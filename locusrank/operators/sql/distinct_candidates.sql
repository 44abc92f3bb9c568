SELECT DISTINCT * FROM ($finite_scored_genes)
