WITH counts AS ($listed_counts),
candidates AS (
    SELECT {'scorer': scorer, 'number': loci} AS loci, gene, score AS rf_score
    FROM ($distinct_candidates)
    UNPIVOT INCLUDE NULLS (score FOR scorer IN (rf_score, gprior_score, toppgene_score, mantis_probability)))
SELECT number AS loci, gene, bool_or(scorer = 'rf_score') AS wins_rf, bool_or(scorer = 'gprior_score') AS wins_gprior,
       bool_or(scorer = 'toppgene_score') AS wins_toppgene, bool_or(scorer = 'mantis_probability') AS wins_mantis,
       CAST(count(*) AS INTEGER) AS votes
FROM (SELECT loci.*, gene FROM ($winning_places)) GROUP BY ALL
