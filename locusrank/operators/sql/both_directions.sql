-- The neighbours that the rows of `edges` make.
SELECT gene, neighbour, max(strength) AS strength,
       max(coexpression) AS coexpression, max(experiments) AS experiments, max(database) AS database
FROM (SELECT gene1 AS gene, gene2 AS neighbour, * FROM edges UNION ALL SELECT gene2, gene1, * FROM edges)
GROUP BY gene, neighbour
