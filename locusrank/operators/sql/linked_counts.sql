WITH neighbours AS ($gene_network), known AS ($known_genes)
FROM ($neighbour_counts)
