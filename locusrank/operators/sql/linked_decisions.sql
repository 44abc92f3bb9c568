WITH candidates AS ($distinct_candidates), counts AS ($linked_counts)
FROM ($decisions)
