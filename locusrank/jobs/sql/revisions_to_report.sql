WITH revisions AS (FROM score_revisions), known AS ($known_genes),
old_candidates AS ($distinct_candidates),
new_candidates AS (SELECT DISTINCT * EXCLUDE (previous_score, revision_id, change) FROM ($revised_scored_genes)),
old_counts AS ($linked_counts),
new_counts AS (
    WITH links AS ($merge_link_revisions), edges AS (FROM ($named_links) WHERE confident),
    neighbours AS ($both_directions)
    FROM ($neighbour_counts)),
runs(run) AS (
    (WITH candidates AS (FROM old_candidates), counts AS (FROM old_counts) SELECT 'old', * FROM ($winning_places))
    UNION ALL
    (WITH candidates AS (FROM old_candidates), counts AS (FROM new_counts) SELECT 'links', * FROM ($winning_places))
    UNION ALL
    (WITH candidates AS (FROM new_candidates), counts AS (FROM old_counts) SELECT 'scores', * FROM ($winning_places))
    UNION ALL
    (WITH candidates AS (FROM new_candidates), counts AS (FROM new_counts) SELECT 'new', * FROM ($winning_places))),
places AS (
    SELECT loci, gene, bool_or(run = 'old') AS won, bool_or(run = 'new') AS wins,
           bool_or(run = 'links') = wins AS by_links, bool_or(run = 'scores') = wins AS by_scores
    FROM runs GROUP BY loci, gene)
SELECT loci, gene, CASE WHEN won AND wins THEN 'kept' WHEN wins THEN 'gained' ELSE 'lost' END AS change,
       CASE WHEN won AND wins THEN NULL WHEN by_links AND by_scores THEN 'either' WHEN by_links THEN 'links'
            WHEN by_scores THEN 'scores' ELSE 'together' END AS cause,
       (SELECT max(tier) FROM runs WHERE run = 'old' AND runs.loci IS NOT DISTINCT FROM places.loci) AS old_tier,
       (SELECT max(tier) FROM runs WHERE run = 'new' AND runs.loci IS NOT DISTINCT FROM places.loci) AS new_tier,
       coalesce(direct_ppi_count, 0) AS direct_ppi_count, coalesce(secondary_ppi_count, 0) AS secondary_ppi_count
FROM places LEFT JOIN new_counts USING (gene) WHERE won OR wins
