SELECT ['trait_source', 'trait', 'source', 'all'][1 + grouping(mintrait, source)] AS level, mintrait, source,
       count(*) AS report_rows, count(DISTINCT [loci]) AS locus_count, count(DISTINCT gene) AS gene_count,
       count(DISTINCT gene) FILTER (known) AS known_genes, avg(CAST(rf_score AS DECIMAL(38, 14))) AS mean_score,
       min(min_pvalue) AS best_pvalue
FROM (SELECT *, gene IN ($known_genes) AS known FROM ($selection_report))
GROUP BY CUBE (mintrait, source) HAVING count(*) > 0
