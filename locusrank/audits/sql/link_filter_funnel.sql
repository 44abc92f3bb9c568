WITH mapped AS (SELECT protein_id FROM ($map_gene_identifiers)),
staged AS (
    SELECT least(protein1, protein2) AS a, greatest(protein1, protein2) AS b, CASE
        WHEN protein1 NOT IN (FROM mapped) AND protein2 NOT IN (FROM mapped) THEN 1
        WHEN protein1 NOT IN (FROM mapped) OR protein2 NOT IN (FROM mapped) THEN 2
        WHEN (coexpression <> 0 OR experiments <> 0 OR database <> 0) IS NOT TRUE THEN 3
        WHEN coexpression IS NULL OR experiments IS NULL OR database IS NULL
             OR greatest(coexpression, experiments, database) < 150 THEN 4
        ELSE 5 END AS last_stage
    FROM protein_links)
SELECT stage, stage_name, (SELECT count(*) FROM staged WHERE last_stage >= stage) AS link_rows,
       (SELECT count(DISTINCT (a, b)) FROM staged WHERE last_stage >= stage) AS protein_pairs,
       (SELECT count(DISTINCT protein) FROM (SELECT unnest([a, b]) AS protein, last_stage FROM staged)
        WHERE last_stage >= stage) AS proteins
FROM (VALUES (1, 'all'), (2, 'one_end_mapped'), (3, 'both_ends_mapped'), (4, 'any_evidence'), (5, 'confident'))
     stages (stage, stage_name)
