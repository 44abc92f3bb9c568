WITH places AS (
    SELECT loci, gene, bool_or(wins) AS wins FROM ($linked_decisions)
    WHERE loci IS NOT NULL AND gene IS NOT NULL GROUP BY ALL)
SELECT a.loci AS locus_a, b.loci AS locus_b, count(*) AS gene_pairs,
       count(*) FILTER (a.wins AND b.wins) AS winner_pairs, max(strength) AS top_strength
FROM ($gene_network) n JOIN places a ON a.gene = n.gene JOIN places b ON b.gene = n.neighbour
WHERE a.loci < b.loci AND a.gene <> b.gene GROUP BY ALL
