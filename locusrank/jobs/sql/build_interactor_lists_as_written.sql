WITH supported AS (FROM ($gene_edges) WHERE has_evidence),
outgoing AS (
    SELECT gene1 AS gene, replace(string_agg(gene2, ', ' ORDER BY protein1, protein2, gene1, gene2), 'NA,', '') AS text
    FROM supported GROUP BY gene1),
incoming AS (
    SELECT gene2 AS gene, replace(string_agg(gene1, ', ' ORDER BY protein1, protein2, gene1, gene2), 'NA,', '') AS text
    FROM supported GROUP BY gene2),
glued AS (
    SELECT gene, string_split(coalesce(i.text, 'NA') || ',' || coalesce(o.text, 'NA'), ', ') AS items
    FROM incoming i FULL JOIN outgoing o USING (gene)),
firsts AS (
    SELECT gene, item, min(place) AS place
    FROM (SELECT gene, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM glued) GROUP BY ALL)
SELECT gene, string_agg(item, ', ' ORDER BY place) AS interactors FROM firsts GROUP BY gene
