SELECT gene, min(protein_id) AS protein_id, count(DISTINCT protein_id) AS matching_proteins
FROM gene_list JOIN protein_aliases ON upper(gene) = upper(alias)
WHERE gene NOT IN ('', 'NA') AND starts_with(protein_id, '9606.')
GROUP BY gene
