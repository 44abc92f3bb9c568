WITH mapped AS ($map_gene_identifiers),
named AS (
    SELECT file_id, line_no, protein1, protein2, a.gene AS gene1, b.gene AS gene2
    FROM ($ingest_link_files) JOIN mapped a ON a.protein_id = protein1 JOIN mapped b ON b.protein_id = protein2
    WHERE status = 'ok' AND (coexpression <> 0 OR experiments <> 0 OR database <> 0)),
by_line AS (
    WITH edges AS (SELECT *, row_number() OVER (ORDER BY protein1, line_no, gene1, gene2) AS turn FROM named)
    FROM ($glued_lists_per_file)),
by_protein AS (
    WITH edges AS (SELECT *, row_number() OVER (ORDER BY protein1, protein2, gene1, gene2) AS turn FROM named)
    FROM ($glued_lists_per_file))
SELECT file_id, gene, l.interactors,
       CASE WHEN l.interactors = p.interactors THEN 'none'
            WHEN list_sort(string_split(l.interactors, ', ')) = list_sort(string_split(p.interactors, ', '))
                THEN 'reordered'
            ELSE 'changed' END AS order_effect
FROM by_line l JOIN by_protein p USING (file_id, gene)
