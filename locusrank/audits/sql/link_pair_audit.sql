SELECT least(protein1, protein2) AS protein_a, greatest(protein1, protein2) AS protein_b,
       count(*) FILTER (protein1 <= protein2) AS forward_rows, count(*) FILTER (protein1 > protein2) AS reverse_rows,
       count(DISTINCT [coexpression, experiments, database]) AS versions,
       bool_or(protein1 <> protein2) AND count(DISTINCT protein1) = 1 AS one_way,
       forward_rows > 1 OR reverse_rows > 1 AS repeated, versions > 1 AS conflicting,
       bool_or(coexpression IS NULL OR experiments IS NULL OR database IS NULL) AS null_evidence
FROM protein_links GROUP BY 1, 2
HAVING one_way OR repeated OR conflicting OR null_evidence
