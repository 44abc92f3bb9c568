WITH edges AS (FROM ($gene_edges) WHERE confident)
FROM ($both_directions)
