WITH lists AS (FROM interactor_lists)
FROM ($text_counts)
