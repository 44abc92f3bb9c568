WITH network AS (FROM ($gene_network) WHERE gene <> neighbour),
won AS (
    SELECT gene, count(*) AS loci_won
    FROM (SELECT DISTINCT loci, gene FROM ($linked_decisions) WHERE wins AND gene IS NOT NULL) GROUP BY gene),
seeds AS ($known_genes),
nodes AS (
    SELECT gene FROM won UNION FROM seeds
    UNION SELECT gene FROM network one JOIN network other USING (gene)
    WHERE one.neighbour IN (SELECT gene FROM won) AND other.neighbour IN (FROM seeds)
        AND one.neighbour <> other.neighbour)
SELECT gene,
       CASE WHEN gene IN (FROM seeds) THEN if(loci_won > 0, 'known_winner', 'known')
            ELSE if(loci_won > 0, 'winner', 'bridge') END AS role,
       protein_id, coalesce(loci_won, 0) AS loci_won, neighbour, strength
FROM nodes LEFT JOIN won USING (gene) LEFT JOIN ($map_gene_identifiers) USING (gene)
LEFT JOIN (FROM network WHERE neighbour IN (FROM nodes)) USING (gene)
