-- `codebooks` with each entry that is the nearest of some rows of `parts` moved to their mean, rounded down.
SELECT part, entry, coalesce(mean, centre) AS centre
FROM codebooks LEFT JOIN (
    SELECT part, entry, list(component ORDER BY place) AS mean
    FROM (
        SELECT part, entry, place, floor(sum(step) / count(*))::BIGINT AS component
        FROM (SELECT part, entry, unnest(steps) AS step, generate_subscripts(steps, 1) AS place FROM ($nearest_entries))
        GROUP BY ALL)
    GROUP BY ALL
) USING (part, entry)
