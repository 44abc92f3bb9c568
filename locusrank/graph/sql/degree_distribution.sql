WITH genes AS (
    SELECT gene IN ($known_genes) AS known, count(neighbour) AS degree
    FROM ($map_gene_identifiers) LEFT JOIN ($gene_network) USING (gene) GROUP BY gene)
SELECT DISTINCT known, degree, count(*) OVER (PARTITION BY known, degree) AS gene_count,
       cume_dist() OVER (PARTITION BY known ORDER BY degree DESC) AS share_at_least
FROM genes
