WITH won AS ($locus_winners), survivors AS ($direct_stage_survivors)
SELECT (SELECT count(*) FROM (SELECT loci FROM won GROUP BY loci HAVING count(*) > 1)) AS multi_gene_loci,
       (SELECT count(*) FROM won WHERE tier = 1) AS tier1_genes,
       (SELECT count(*) FROM won WHERE tier = 2) AS tier2_genes,
       (SELECT count(DISTINCT [loci]) FROM won WHERE tier = 3) AS tier3_loci,
       (SELECT count(DISTINCT [loci]) FROM survivors WHERE NOT resolved) AS loci_tied_after_direct,
       (SELECT count(*) FROM survivors WHERE resolved) AS loci_resolved_by_direct
