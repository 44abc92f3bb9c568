-- State 0 is the table as delivered, and state n has the revisions of the first n months that have any.
WITH dated AS (
    SELECT *, CAST(date_trunc('month', make_timestamp(epoch_us(issued_at))) AS DATE) AS month_start,
           dense_rank() OVER (ORDER BY month_start) AS since
    FROM score_revisions),
states AS (SELECT DISTINCT since AS state, month_start FROM dated UNION ALL SELECT 0, NULL),
latest AS (
    SELECT state, loci, gene, if(isfinite(rf_score), rf_score, NULL) AS new_score, true AS revised
    FROM dated JOIN states ON since <= state WHERE loci IS NOT NULL AND gene IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY state, loci, gene ORDER BY issued_at DESC, revision_id DESC) = 1),
merged AS (
    SELECT DISTINCT * EXCLUDE (new_score, revised) REPLACE (if(revised, new_score, rf_score) AS rf_score)
    FROM (SELECT *, unnest((SELECT list(state) FROM states)) AS state FROM ($finite_scored_genes))
    FULL JOIN latest USING (state, loci, gene)),
candidates AS (SELECT {'state': state, 'number': loci} AS loci, gene, rf_score FROM merged),
counts AS ($listed_counts),
won AS (SELECT loci.state AS state, loci.number AS loci, gene FROM ($winning_places)),
won_before AS (SELECT state + 1 AS state, loci, gene FROM won)
SELECT month_start, loci, gene, change
FROM (SELECT *, 'gained' AS change FROM (FROM won EXCEPT FROM won_before)
      UNION ALL SELECT *, 'lost' FROM (FROM won_before EXCEPT FROM won))
JOIN states USING (state) WHERE state > 0
