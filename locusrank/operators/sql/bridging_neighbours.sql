WITH neighbours AS ($listed_network), known AS ($known_genes),
sharers AS (SELECT neighbour, count(*) AS sharers FROM neighbours JOIN known USING (gene) GROUP BY neighbour)
SELECT gene, neighbour, coalesce(neighbour IN (FROM known), false) AS neighbour_known,
       coalesce(sharers, 0) AS known_sharers, sharers IS NOT NULL AS shared
FROM (SELECT DISTINCT gene FROM scored_genes WHERE gene IS NOT NULL)
LEFT JOIN neighbours USING (gene) LEFT JOIN sharers USING (neighbour)
