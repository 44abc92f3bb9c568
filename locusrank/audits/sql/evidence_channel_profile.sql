WITH scores AS (
    FROM (SELECT * EXCLUDE (protein1, protein2),
                 coexpression IS NOT NULL AND experiments IS NOT NULL AND database IS NOT NULL
                     AND greatest(coexpression, experiments, database) >= 150 AS used
          FROM protein_links)
    UNPIVOT INCLUDE NULLS (score FOR channel IN (COLUMNS(* EXCLUDE (used))))),
channels AS (SELECT column_name AS channel FROM (DESCRIBE SELECT * EXCLUDE (protein1, protein2) FROM protein_links))
SELECT channel, count(used) - count(score) AS null_rows, count(*) FILTER (score > 0) AS positive_rows,
       count(*) FILTER (score >= 150) AS rows_from_150, count(*) FILTER (score >= 150 AND NOT used) AS unused_rows,
       avg(score) FILTER (score > 0) AS mean_positive, median(score) FILTER (score > 0) AS median_positive
FROM channels LEFT JOIN scores USING (channel) GROUP BY channel
