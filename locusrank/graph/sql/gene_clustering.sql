WITH pairs AS (SELECT gene, neighbour FROM ($gene_network) WHERE gene <> neighbour),
degrees AS (SELECT gene, count(*) AS degree FROM pairs GROUP BY gene),
upward AS (
    SELECT p.* FROM pairs p JOIN degrees a ON a.gene = p.gene JOIN degrees b ON b.gene = p.neighbour
    WHERE (a.degree, a.gene) < (b.degree, b.gene)),
corners AS (
    SELECT unnest([a.gene, b.gene, b.neighbour]) AS gene, 1 AS corner
    FROM upward a JOIN upward b ON b.gene = a.neighbour JOIN upward c ON c.gene = a.gene AND c.neighbour = b.neighbour)
SELECT gene, degree, count(corner) AS triangles, 2 * triangles / nullif(degree * (degree - 1), 0) AS clustering
FROM degrees LEFT JOIN corners USING (gene) GROUP BY gene, degree
