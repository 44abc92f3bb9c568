SELECT gene, count(listed + strength) AS kept, count(*) - count(listed) AS gained, count(*) - count(strength) AS lost,
       kept / count(*) AS overlap
FROM (SELECT *, 0 AS listed FROM ($listed_network)) FULL JOIN ($gene_network) USING (gene, neighbour)
GROUP BY gene
