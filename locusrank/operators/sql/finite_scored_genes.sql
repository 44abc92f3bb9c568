SELECT * REPLACE (
    if(isfinite(training_score), training_score, NULL) AS training_score,
    if(isfinite(rf_score), rf_score, NULL) AS rf_score,
    if(isfinite(min_pvalue), min_pvalue, NULL) AS min_pvalue,
    if(isfinite(gprior_score), gprior_score, NULL) AS gprior_score,
    if(isfinite(toppgene_score), toppgene_score, NULL) AS toppgene_score,
    if(isfinite(mantis_probability), mantis_probability, NULL) AS mantis_probability)
FROM scored_genes
