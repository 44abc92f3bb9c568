WITH marked AS (
    SELECT *, coalesce(gene IN ($known_genes), false) AS known, rf_score = max(rf_score) OVER (PARTITION BY loci) AS top
    FROM ($listed_decisions) WHERE loci IS NOT NULL AND tier IS NOT NULL),
per_locus AS (
    SELECT tier, bool_or(known AND wins) AS some_known, bool_and(known OR NOT wins) AS all_known,
           bool_or(known AND top) AS top_known, count(DISTINCT gene) FILTER (known) AS known_genes,
           count(DISTINCT gene) AS genes
    FROM marked GROUP BY loci, tier)
SELECT tier, count(*) AS test_loci, count(*) FILTER (some_known) AS known_selected,
       count(*) FILTER (all_known) AS only_known_selected, count(*) FILTER (top_known) AS known_top_scored,
       sum(known_genes / genes) AS chance_hits
FROM per_locus WHERE known_genes BETWEEN 1 AND genes - 1 GROUP BY tier
