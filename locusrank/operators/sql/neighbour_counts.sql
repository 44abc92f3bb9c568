-- The counts of each gene in `neighbours`, given the genes in `known`.
SELECT gene, count(*) AS neighbour_count,
       count(*) FILTER (neighbour IN (SELECT gene FROM known)) AS direct_ppi_count,
       count(*) FILTER (neighbour IN (SELECT neighbour FROM neighbours JOIN known USING (gene))) AS secondary_ppi_count
FROM neighbours
GROUP BY gene
