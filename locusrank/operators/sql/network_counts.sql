SELECT gene, gene IN ($known_genes) AS known, coalesce(neighbour_count, 0) AS neighbour_count,
       coalesce(direct_ppi_count, 0) AS direct_ppi_count, coalesce(secondary_ppi_count, 0) AS secondary_ppi_count
FROM (SELECT DISTINCT gene FROM scored_genes WHERE gene IS NOT NULL) LEFT JOIN ($listed_counts) USING (gene)
