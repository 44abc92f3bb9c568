WITH split AS (
    SELECT gene, string_split(coalesce(interactors, ''), ', ') AS plain,
           [trim(item, ' ') FOR item IN string_split(coalesce(interactors, ''), ',')] AS fine
    FROM interactor_lists),
cleaned AS (SELECT *, list_sort(list_distinct([item FOR item IN fine IF item NOT IN ('', 'NA')])) AS symbols FROM split)
SELECT gene, nullif(array_to_string(symbols, ', '), '') AS interactors,
       len([item FOR item IN plain IF contains(item, ',')]) AS glued_items,
       len([item FOR item IN fine IF item = 'NA']) AS na_markers,
       len([item FOR item IN symbols IF contains(item, ' ')]) AS fused_symbols,
       len(symbols) - len(list_intersect(symbols, plain)) AS hidden_neighbours
FROM cleaned
