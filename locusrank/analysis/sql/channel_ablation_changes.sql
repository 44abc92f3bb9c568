WITH named AS ($gene_edges)
SELECT 'coexpression' AS left_out, *
FROM (WITH reduced AS (SELECT *, experiments AS a, database AS b FROM named) FROM ($changes_on_two_channels))
UNION ALL SELECT 'experiments', *
FROM (WITH reduced AS (SELECT *, coexpression AS a, database AS b FROM named) FROM ($changes_on_two_channels))
UNION ALL SELECT 'database', *
FROM (WITH reduced AS (SELECT *, coexpression AS a, experiments AS b FROM named) FROM ($changes_on_two_channels))
