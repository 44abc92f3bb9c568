WITH revisions AS (FROM score_revisions)
SELECT loci, gene, training_score, rf_score, previous_score, revision_id, change FROM ($revised_scored_genes)
