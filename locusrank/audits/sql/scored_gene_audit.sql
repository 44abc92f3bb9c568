WITH pairs AS (
    SELECT loci, gene, count(*) AS row_count, [
        if(loci IS NULL, 'missing_locus', NULL),
        if(gene IS NULL OR gene IN ('', 'NA'), 'missing_gene', NULL),
        if(bool_or(rf_score IS NULL), 'missing_score', NULL),
        if(count(*) > 1, 'repeated_pair', NULL),
        if(count(DISTINCT rf_score) > 1, 'conflicting_scores', NULL),
        if(gene IN ($known_genes) AND bool_or(training_score IS DISTINCT FROM 1), 'conflicting_label', NULL),
        if(gene IN (SELECT gene FROM scored_genes GROUP BY gene HAVING count(DISTINCT loci) > 1), 'several_loci', NULL)
    ] AS problems
    FROM ($finite_scored_genes) GROUP BY loci, gene)
FROM (SELECT loci, gene, unnest(problems) AS problem, row_count FROM pairs) WHERE problem IS NOT NULL
