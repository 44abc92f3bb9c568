-- The winners that change when only the scores `a` and `b` of the rows of `reduced` count.
WITH edges AS (FROM reduced WHERE a IS NOT NULL AND b IS NOT NULL AND greatest(a, b) >= 150),
run AS (SELECT loci, gene, tier FROM ($winners_on_edges)),
baseline AS (SELECT loci, gene, tier FROM ($linked_decisions) WHERE wins)
SELECT loci, gene, 'gained' AS change, tier FROM (FROM run EXCEPT FROM baseline)
UNION ALL SELECT loci, gene, 'lost', tier FROM (FROM baseline EXCEPT FROM run)
