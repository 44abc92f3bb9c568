-- Each row of `parts` with its nearest entry in `codebooks`, ties to the lower index.
SELECT vec_id, part, steps, entry,
    list_sum([(steps[place] - centre[place]) * (steps[place] - centre[place])
              FOR place IN range(1, len(steps) + 1)]) AS distance
FROM parts JOIN codebooks USING (part)
QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
