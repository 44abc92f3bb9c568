SELECT gene, trim(item, ' ') AS neighbour
FROM (SELECT gene, unnest(string_split(interactors, ',')) AS item FROM interactor_lists)
WHERE trim(item, ' ') NOT IN ('', 'NA')
