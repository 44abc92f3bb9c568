WITH genes AS (
    SELECT gene, max(COLUMNS('rf_score|gprior_score|toppgene_score|mantis_probability'))
    FROM ($finite_scored_genes) GROUP BY gene),
ranked AS (
    SELECT scorer, known, (rank() OVER by_value + count(*) OVER by_value) / 2 AS mean_rank
    FROM (SELECT * EXCLUDE (gene, neighbour_count) FROM genes JOIN ($network_counts) USING (gene))
    UNPIVOT (score FOR scorer IN (COLUMNS(* EXCLUDE (known))))
    WINDOW by_value AS (PARTITION BY scorer ORDER BY score)),
scorers AS (
    SELECT unnest(['rf_score', 'gprior_score', 'toppgene_score', 'mantis_probability', 'direct_ppi_count',
                   'secondary_ppi_count']) AS scorer)
SELECT scorer, count(*) FILTER (known) AS known_genes, count(*) FILTER (NOT known) AS other_genes,
       (sum(mean_rank) FILTER (known) - known_genes * (known_genes + 1) / 2)
           / nullif(known_genes * other_genes, 0) AS auc
FROM scorers LEFT JOIN ranked USING (scorer) GROUP BY scorer
