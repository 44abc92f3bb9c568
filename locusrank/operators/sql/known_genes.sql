SELECT DISTINCT gene FROM scored_genes WHERE training_score = 1 AND gene IS NOT NULL
