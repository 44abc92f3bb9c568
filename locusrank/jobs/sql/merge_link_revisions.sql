SELECT protein1, protein2, coexpression, experiments, database, CAST(NULL AS BIGINT) AS revision_id, 'kept' AS change
FROM protein_links ANTI JOIN link_revisions USING (protein1, protein2)
UNION ALL
SELECT protein1, protein2, coexpression, experiments, database, revision_id, coalesce(change, 'inserted')
FROM ($stream_link_state)
LEFT JOIN (SELECT DISTINCT protein1, protein2, 'updated' AS change FROM protein_links) USING (protein1, protein2)
WHERE NOT withdrawn
