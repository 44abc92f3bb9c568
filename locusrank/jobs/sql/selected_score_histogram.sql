-- In units of 1/58 of a billionth, the width and its half are whole numbers.
WITH scores AS (
    SELECT 58 * CAST(round(rf_score * 1e9) AS HUGEINT) AS x FROM ($selection_report) WHERE rf_score IS NOT NULL),
layout AS (
    SELECT min(x) AS low, (max(x) - min(x)) // 29 AS width,
           if(width = 0, low, low - ((low - width // 2) % width + width) % width) AS origin
    FROM scores HAVING count(*) > 0),
bins AS (SELECT *, CAST(unnest(range(if(width = 0, 1, 30))) AS INTEGER) AS bin FROM layout)
SELECT bin, (origin + bin * width) / 58e9 AS bin_lower, (origin + (bin + 1) * width) / 58e9 AS bin_upper,
       (SELECT count(*) FROM scores
        WHERE x <= origin + (bin + 1) * width AND (bin = 0 OR x > origin + bin * width)) AS gene_count
FROM bins
