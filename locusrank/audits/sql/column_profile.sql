-- One row per column of `profiled`.
SELECT unnest(names) AS column_name, CAST(generate_subscripts(names, 1) AS INTEGER) AS column_position,
       CAST(len(names) AS INTEGER) AS column_count, row_count, row_count - unnest(filled) AS null_count,
       unnest(different) AS distinct_count
FROM (SELECT (SELECT list(column_name) FROM (DESCRIBE FROM profiled)) AS names,
             (SELECT count(*) FROM profiled) AS row_count,
             (SELECT [*COLUMNS(*)] FROM (SELECT count(COLUMNS(*)) FROM profiled)) AS filled,
             (SELECT [*COLUMNS(*)] FROM (SELECT count(DISTINCT COLUMNS(*)) FROM profiled)) AS different)
