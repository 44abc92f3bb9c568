SELECT d.loci, gene, rf_score, training_score, locusname, rsid_lead_snp, source, type, cp_leadsnp, cps, mintrait,
       min_pvalue, gprior_score, toppgene_score, mantis_probability, gtex_signif_sexbias,
       CASE WHEN candidates = scored THEN max(rf_score) OVER (PARTITION BY d.loci) - rf_score END AS gap_to_top,
       direct_ppi_count, secondary_ppi_count, s.* EXCLUDE (loci, candidates, scored, locus_genes)
FROM ($listed_decisions) d JOIN ($locus_statistics) s ON d.loci IS NOT DISTINCT FROM s.loci
