-- Each file's glued lists from the rows of `edges`, in the order of their `turn`.
WITH outgoing AS (
    SELECT file_id, gene1 AS gene, replace(string_agg(gene2, ', ' ORDER BY turn), 'NA,', '') AS text
    FROM edges GROUP BY ALL),
incoming AS (
    SELECT file_id, gene2 AS gene, replace(string_agg(gene1, ', ' ORDER BY turn), 'NA,', '') AS text
    FROM edges GROUP BY ALL),
glued AS (
    SELECT file_id, gene, string_split(coalesce(i.text, 'NA') || ',' || coalesce(o.text, 'NA'), ', ') AS items
    FROM incoming i FULL JOIN outgoing o USING (file_id, gene))
SELECT file_id, gene,
       array_to_string(list_filter(items, lambda item, place: list_position(items, item) = place), ', ') AS interactors
FROM glued
