WITH won AS (SELECT DISTINCT loci, gene FROM ($linked_decisions) WHERE wins AND gene IS NOT NULL),
cited AS (SELECT *, neighbour AS known_gene FROM ($gene_network) WHERE neighbour IN ($known_genes))
SELECT loci, gene, known_gene, coexpression, experiments, database,
       CASE strength WHEN coexpression THEN 'coexpression' WHEN experiments THEN 'experiments'
                     WHEN database THEN 'database' END AS best_channel,
       CASE WHEN known_gene IS NOT NULL THEN EXISTS (
           FROM scored_genes s WHERE s.gene = known_gene AND s.loci IS NOT DISTINCT FROM won.loci) END AS same_locus
FROM won LEFT JOIN cited USING (gene)
