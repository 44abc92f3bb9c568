-- Every row of `candidates` with its tier and fate, given `counts`.
WITH half_deviations AS (SELECT 2 AS k)
FROM ($decisions_at_threshold)
