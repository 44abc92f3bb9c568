WITH pairs AS (SELECT gene, neighbour, count(*) AS mentions FROM ($list_mentions) GROUP BY ALL)
SELECT l.gene, p.neighbour, coalesce(p.mentions, 0) AS mentions, back.gene IS NOT NULL AS mutual
FROM interactor_lists l
LEFT JOIN pairs p ON p.gene = l.gene
LEFT JOIN pairs back ON back.gene = p.neighbour AND back.neighbour = p.gene
