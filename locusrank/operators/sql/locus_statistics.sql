SELECT loci, count(*) AS candidates, count(rf_score) AS scored,
       avg(CAST(rf_score AS DECIMAL(38, 14))) AS avgscore_per_locus,
       CASE WHEN scored > 1 THEN if(min(rf_score) = max(rf_score), 0, var_samp(rf_score)) END AS variance_per_locus,
       sqrt(variance_per_locus) AS sd_per_locus, avgscore_per_locus + sd_per_locus AS upper_sd_threshold,
       if(quantile_disc(rf_score, 0) = quantile_disc(rf_score, 1), 0,
          quantile_cont(rf_score, 0.75) - quantile_cont(rf_score, 0.25)) AS iqr_per_locus,
       CASE WHEN candidates > 1 AND scored = candidates
            THEN sum(top - rf_score) / (candidates - 1) END AS avg_topgene_diff_per_locus,
       string_agg(coalesce(gene, 'NA'), ', ' ORDER BY coalesce(gene, 'NA')) AS locus_genes
FROM (SELECT *, max(rf_score) OVER (PARTITION BY loci) AS top FROM ($distinct_candidates))
GROUP BY loci
