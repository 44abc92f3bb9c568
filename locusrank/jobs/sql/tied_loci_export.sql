SELECT *, count(*) OVER (PARTITION BY loci) AS winner_rows FROM ($locus_winners) QUALIFY winner_rows > 1
