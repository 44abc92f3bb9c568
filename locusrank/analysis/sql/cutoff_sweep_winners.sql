WITH named AS ($gene_edges),
runs AS (
    SELECT 1 AS cutoff, * FROM (WITH edges AS (FROM named WHERE strength >= 1) FROM ($winners_on_edges))
    UNION ALL SELECT 150, * FROM (WITH edges AS (FROM named WHERE strength >= 150) FROM ($winners_on_edges))
    UNION ALL SELECT 400, * FROM (WITH edges AS (FROM named WHERE strength >= 400) FROM ($winners_on_edges))
    UNION ALL SELECT 700, * FROM (WITH edges AS (FROM named WHERE strength >= 700) FROM ($winners_on_edges))
    UNION ALL SELECT 900, * FROM (WITH edges AS (FROM named WHERE strength >= 900) FROM ($winners_on_edges)))
SELECT *, bool_or(cutoff = 150) OVER (PARTITION BY loci, gene) AS wins_at_150 FROM runs
