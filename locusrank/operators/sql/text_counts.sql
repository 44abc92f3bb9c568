-- Both counts by plain text handling of the rows of `lists`.
WITH texts AS (
    SELECT gene, training_score, nullif(interactors, '') AS text FROM scored_genes LEFT JOIN lists USING (gene)),
items AS (SELECT gene, training_score, unnest(coalesce(string_split(text, ', '), [NULL])) AS item FROM texts),
shared AS (SELECT DISTINCT item AS shared_item, true AS found FROM items WHERE training_score = 1),
secondary AS (
    SELECT gene, count(found) AS secondary_ppi_count
    FROM items LEFT JOIN shared ON item IS NOT DISTINCT FROM shared_item GROUP BY gene),
pattern AS (SELECT string_agg(regexp_escape(gene), '|' ORDER BY gene) FROM ($known_genes) WHERE gene <> ''),
direct AS (
    SELECT gene, coalesce(len(regexp_extract_all(text, (FROM pattern))), 0) AS direct_ppi_count
    FROM (SELECT DISTINCT gene, text FROM texts))
SELECT d.gene, direct_ppi_count, secondary_ppi_count
FROM direct d JOIN secondary s ON d.gene IS NOT DISTINCT FROM s.gene
