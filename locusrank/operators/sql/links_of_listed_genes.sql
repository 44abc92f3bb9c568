WITH mapped AS ($map_gene_identifiers)
SELECT gene, protein_id, 1 AS side, protein2 AS other_protein, coexpression, experiments, database
FROM mapped LEFT JOIN protein_links ON protein1 = protein_id
UNION ALL
SELECT gene, protein_id, 2, protein1, coexpression, experiments, database
FROM mapped LEFT JOIN protein_links ON protein2 = protein_id
