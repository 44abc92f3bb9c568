WITH neighbours AS ($listed_network), known AS ($known_genes)
FROM ($neighbour_counts)
