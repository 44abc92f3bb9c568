SELECT mintrait, gene,
       CAST(rank() OVER (PARTITION BY mintrait ORDER BY max(rf_score) DESC, direct_ppi_count DESC,
                         secondary_ppi_count DESC) AS INTEGER) AS trait_rank,
       max(rf_score) AS best_score, count(DISTINCT [loci]) AS loci_won, direct_ppi_count, secondary_ppi_count
FROM ($selection_report) ANTI JOIN ($known_genes) USING (gene)
WHERE gene IS NOT NULL AND rf_score IS NOT NULL
GROUP BY mintrait, gene, direct_ppi_count, secondary_ppi_count
QUALIFY trait_rank <= 20
