WITH ends AS (
    SELECT gene, bool_or(has_evidence) AS has_evidence, bool_or(confident) AS confident
    FROM (SELECT unnest([gene1, gene2]) AS gene, has_evidence, confident FROM ($gene_edges)) GROUP BY gene)
SELECT gene, protein_id, CASE
    WHEN gene NOT IN (SELECT gene FROM gene_list WHERE gene IS NOT NULL) THEN 'not_listed'
    WHEN protein_id IS NULL THEN 'unmapped'
    WHEN protein_id NOT IN (SELECT unnest([protein1, protein2]) FROM protein_links) THEN 'no_links'
    WHEN has_evidence IS NULL THEN 'no_listed_neighbour'
    WHEN NOT has_evidence THEN 'no_evidence'
    WHEN NOT confident THEN 'not_confident'
    ELSE 'connected' END AS status
FROM (SELECT DISTINCT gene FROM scored_genes WHERE gene IS NOT NULL)
LEFT JOIN ($map_gene_identifiers) USING (gene) LEFT JOIN ends USING (gene)
