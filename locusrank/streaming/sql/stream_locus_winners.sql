WITH revisions AS (FROM score_revisions),
candidates AS (SELECT DISTINCT * EXCLUDE (previous_score, revision_id, change) FROM ($revised_scored_genes)),
counts AS ($listed_counts)
FROM ($winning_places)
