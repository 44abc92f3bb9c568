WITH candidates AS ($distinct_candidates), lists AS ($build_interactor_lists_as_written),
runs AS (
    SELECT 'intended' AS run, * FROM ($linked_decisions)
    UNION ALL SELECT 'as_written', * FROM (WITH counts AS ($text_counts) FROM ($decisions)))
SELECT loci, gene, min(run) FILTER (wins) AS wins_under, tier,
       min(direct_ppi_count) FILTER (run = 'intended') AS direct_intended,
       min(secondary_ppi_count) FILTER (run = 'intended') AS secondary_intended,
       min(direct_ppi_count) FILTER (run = 'as_written') AS direct_as_written,
       min(secondary_ppi_count) FILTER (run = 'as_written') AS secondary_as_written
FROM runs GROUP BY loci, gene, tier HAVING count(DISTINCT run) FILTER (wins) = 1
