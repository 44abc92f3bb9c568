SELECT 'gene_list' AS table_name, * FROM (WITH profiled AS (FROM gene_list) FROM ($column_profile))
UNION ALL SELECT 'protein_aliases', * FROM (WITH profiled AS (FROM protein_aliases) FROM ($column_profile))
UNION ALL SELECT 'protein_links', * FROM (WITH profiled AS (FROM protein_links) FROM ($column_profile))
UNION ALL SELECT 'scored_genes', * FROM (WITH profiled AS (FROM scored_genes) FROM ($column_profile))
UNION ALL SELECT 'interactor_lists', * FROM (WITH profiled AS (FROM interactor_lists) FROM ($column_profile))
