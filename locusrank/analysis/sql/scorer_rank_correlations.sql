WITH scores AS (
    FROM (SELECT row_number() OVER () AS candidate, * FROM ($distinct_candidates))
    UNPIVOT (score FOR scorer IN (rf_score, gprior_score, toppgene_score, mantis_probability))),
points AS (
    SELECT a.scorer AS scorer_a, b.scorer AS scorer_b, a.score AS x, b.score AS y,
           rank() OVER by_x + count(*) OVER by_x AS x_rank, rank() OVER by_y + count(*) OVER by_y AS y_rank
    FROM scores a JOIN scores b ON a.candidate = b.candidate AND a.scorer < b.scorer
    WINDOW by_x AS (PARTITION BY a.scorer, b.scorer ORDER BY a.score),
           by_y AS (PARTITION BY a.scorer, b.scorer ORDER BY b.score)),
scorers AS (SELECT unnest(['rf_score', 'gprior_score', 'toppgene_score', 'mantis_probability']) AS name)
SELECT scorer_a, scorer_b, count(x) AS candidates,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL) AS value_correlation,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x_rank, y_rank), NULL) AS rank_correlation
FROM (SELECT a.name AS scorer_a, b.name AS scorer_b FROM scorers a JOIN scorers b ON a.name < b.name)
LEFT JOIN points USING (scorer_a, scorer_b) GROUP BY ALL
