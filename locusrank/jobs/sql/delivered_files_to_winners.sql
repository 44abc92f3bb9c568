WITH links AS (FROM ($ingest_link_files) WHERE status = 'ok'),
edges AS (FROM ($named_links) WHERE confident),
neighbours AS ($both_directions),
candidates AS (SELECT DISTINCT loci, gene, training_score, rf_score FROM ($ingest_scored_files) WHERE status = 'ok'),
known AS (SELECT DISTINCT gene FROM candidates WHERE training_score = 1 AND gene IS NOT NULL),
counts AS ($neighbour_counts)
FROM ($winning_places)
