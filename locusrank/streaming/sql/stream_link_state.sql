SELECT protein1, protein2, revision_id, coexpression, experiments, database, withdrawn, issued_at,
       count(*) OVER pair AS revisions, min(issued_at) OVER pair AS first_issued_at
FROM (SELECT DISTINCT * FROM link_revisions)
WINDOW pair AS (PARTITION BY protein1, protein2)
QUALIFY row_number() OVER (pair ORDER BY issued_at DESC, revision_id DESC) = 1
