-- The report on the scored genes, given `counts`.
WITH candidates AS ($distinct_candidates)
SELECT DISTINCT d.loci, gene, rf_score, training_score, locus_genes, avgscore_per_locus, sd_per_locus,
       upper_sd_threshold, direct_ppi_count, secondary_ppi_count, avg_topgene_diff_per_locus, variance_per_locus,
       iqr_per_locus, locusname, rsid_lead_snp, source, type, cp_leadsnp, cps, mintrait, min_pvalue, gprior_score,
       toppgene_score, mantis_probability, gtex_signif_sexbias
FROM ($decisions) d JOIN ($locus_statistics) s ON d.loci IS NOT DISTINCT FROM s.loci
WHERE wins
