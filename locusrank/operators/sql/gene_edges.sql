WITH links AS (FROM protein_links)
FROM ($named_links)
