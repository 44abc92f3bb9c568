SELECT gene, string_agg(neighbour, ', ' ORDER BY neighbour) AS interactors, count(*) AS interactor_count
FROM ($gene_network) GROUP BY gene
