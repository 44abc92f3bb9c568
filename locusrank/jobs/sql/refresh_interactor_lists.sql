WITH links AS ($merge_link_revisions), edges AS (FROM ($named_links) WHERE confident)
SELECT gene,
       CASE WHEN count(o.strength) = 0 THEN 'added' WHEN count(n.strength) = 0 THEN 'removed'
            ELSE 'changed' END AS change,
       string_agg(neighbour, ', ' ORDER BY neighbour) FILTER (n.strength IS NOT NULL) AS interactors,
       count(*) - count(o.strength) AS gained, count(*) - count(n.strength) AS lost
FROM ($gene_network) o FULL JOIN ($both_directions) n USING (gene, neighbour)
GROUP BY gene HAVING gained + lost > 0
