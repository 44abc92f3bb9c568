-- The rows of `links` between listed genes.
WITH mapped AS ($map_gene_identifiers)
SELECT protein1, a.gene AS gene1, protein2, b.gene AS gene2, coexpression, experiments, database,
       coalesce(coexpression <> 0 OR experiments <> 0 OR database <> 0, false) AS has_evidence,
       CASE WHEN coexpression IS NOT NULL AND experiments IS NOT NULL AND database IS NOT NULL
            THEN greatest(coexpression, experiments, database) END AS strength,
       coalesce(strength >= 150, false) AS confident
FROM links JOIN mapped a ON a.protein_id = protein1 JOIN mapped b ON b.protein_id = protein2
