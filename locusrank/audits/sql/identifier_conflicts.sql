WITH mapped AS ($map_gene_identifiers),
findings AS (
    SELECT DISTINCT 'unmapped_gene' AS kind, gene AS subject, CAST([] AS VARCHAR[]) AS members
    FROM gene_list ANTI JOIN mapped USING (gene) WHERE gene NOT IN ('', 'NA')
    UNION ALL
    SELECT 'ambiguous_gene', gene, list_sort(list(DISTINCT a.protein_id))
    FROM mapped JOIN protein_aliases a ON upper(gene) = upper(alias)
    WHERE matching_proteins > 1 AND starts_with(a.protein_id, '9606.') GROUP BY gene
    UNION ALL
    SELECT 'shared_protein', protein_id, list(gene ORDER BY gene) FROM mapped GROUP BY protein_id HAVING count(*) > 1)
SELECT kind, subject, len(members) AS member_count, members FROM findings
