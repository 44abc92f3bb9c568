-- All columns of the scored genes after the rows of `revisions`.
WITH latest AS (
    SELECT loci, gene, if(isfinite(rf_score), rf_score, NULL) AS new_score, revision_id
    FROM revisions WHERE loci IS NOT NULL AND gene IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY loci, gene ORDER BY issued_at DESC, revision_id DESC) = 1)
SELECT * EXCLUDE (new_score, delivered) REPLACE (if(revision_id IS NULL, rf_score, new_score) AS rf_score),
       CASE WHEN revision_id IS NULL THEN 'kept' WHEN delivered THEN 'updated' ELSE 'inserted' END AS change
FROM (SELECT *, rf_score AS previous_score, true AS delivered FROM ($finite_scored_genes))
FULL JOIN latest USING (loci, gene)
