-- A study's loci and genes are made its own by pairing them with its name.
WITH known AS (SELECT DISTINCT {'study': source, 'name': gene} AS gene FROM scored_genes WHERE training_score = 1),
neighbours AS (
    SELECT {'study': source, 'name': gene} AS gene, {'study': source, 'name': neighbour} AS neighbour
    FROM (SELECT DISTINCT source, gene FROM scored_genes) JOIN ($listed_network) USING (gene)),
marks AS (
    SELECT gene AS marked, 1 AS direct, 0 AS secondary FROM known
    UNION SELECT neighbour, 0, 1 FROM neighbours n JOIN known k ON n.gene IS NOT DISTINCT FROM k.gene),
counts AS (
    SELECT gene, CAST(sum(direct) AS BIGINT) AS direct_ppi_count, CAST(sum(secondary) AS BIGINT) AS secondary_ppi_count
    FROM neighbours JOIN marks ON neighbour IS NOT DISTINCT FROM marked GROUP BY gene),
candidates AS (
    SELECT {'study': source, 'number': loci} AS loci, {'study': source, 'name': gene} AS gene, rf_score
    FROM ($distinct_candidates))
SELECT loci.study AS source, * REPLACE (loci.number AS loci, gene.name AS gene) FROM ($winning_places)
