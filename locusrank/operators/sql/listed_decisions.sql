WITH candidates AS ($distinct_candidates), counts AS ($listed_counts)
FROM ($decisions)
