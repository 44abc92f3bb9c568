SELECT loci, gene, rf_score, tier,
       CASE WHEN count(*) OVER locus = count(rf_score) OVER locus
            THEN max(rf_score) OVER locus - rf_score END AS gap_to_top,
       CASE WHEN rf_score IS NOT NULL THEN rank() OVER (locus ORDER BY rf_score DESC NULLS LAST) END AS score_rank,
       CASE WHEN wins THEN 'selected' WHEN rf_score IS NULL THEN 'no_score' WHEN NOT in_pool THEN 'low_score'
            WHEN NOT most_direct THEN 'fewer_direct' ELSE 'fewer_secondary' END AS outcome
FROM ($listed_decisions) WINDOW locus AS (PARTITION BY loci)
