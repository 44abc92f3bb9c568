-- The winning places on the network that the rows of `edges` make.
WITH neighbours AS ($both_directions), known AS ($known_genes), counts AS ($neighbour_counts),
candidates AS ($distinct_candidates)
SELECT * EXCLUDE (rf_score) FROM ($winning_places)
