-- The selection report after all score revisions.
WITH revisions AS (FROM score_revisions),
revised AS (SELECT * EXCLUDE (previous_score, revision_id, change) FROM ($revised_scored_genes))
FROM (WITH scored_genes AS (FROM revised) FROM ($selection_report))
