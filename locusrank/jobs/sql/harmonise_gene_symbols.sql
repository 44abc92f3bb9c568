WITH symbols AS (
    SELECT gene AS symbol, trim(gene, ' ' || chr(160)) AS trimmed, count(*) FILTER (listed) AS list_rows,
           count(*) FILTER (NOT listed) AS scored_rows
    FROM (SELECT gene, true AS listed FROM gene_list UNION ALL SELECT gene, false FROM scored_genes)
    WHERE gene IS NOT NULL GROUP BY gene),
mapped AS (WITH gene_list AS (SELECT trimmed AS gene FROM symbols) FROM ($map_gene_identifiers)),
matched AS (
    SELECT symbols.*, matching_proteins, if(matching_proteins = 1, protein_id, NULL) AS protein_id
    FROM symbols LEFT JOIN mapped ON trimmed = gene)
SELECT symbol,
       CASE WHEN matching_proteins = 1 THEN 'resolved' WHEN matching_proteins > 1 THEN 'ambiguous'
            ELSE 'unmatched' END AS status,
       protein_id,
       coalesce((SELECT trimmed FROM matched other WHERE other.protein_id = matched.protein_id
                 GROUP BY trimmed ORDER BY sum(list_rows + scored_rows) DESC, trimmed LIMIT 1), symbol) AS canonical,
       list_rows, scored_rows
FROM matched
