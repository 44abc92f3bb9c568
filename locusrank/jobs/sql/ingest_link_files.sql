WITH lines AS (FROM link_lines),
split AS (
    SELECT *, CASE WHEN contains(header, chr(9)) THEN chr(9) WHEN contains(header, ',') THEN ',' ELSE ' ' END AS mark,
           string_split(header, mark) AS names,
           [nullif(nullif(field, ''), 'NA') FOR field IN string_split(text, mark)] AS fields
    FROM ($lines_with_headers)),
picked AS (
    SELECT *, [fields[list_position(names, name)] FOR name IN ['coexpression', 'experiments', 'database']] AS scores
    FROM split),
judged AS (
    SELECT *, CASE
        WHEN NOT list_has_all(names, ['coexpression', 'experiments', 'database']) THEN 'missing_column'
        WHEN text = header THEN 'repeated_header'
        WHEN len(fields) <> len(names) THEN 'bad_shape'
        WHEN fields[1] IS NULL OR fields[2] IS NULL THEN 'missing_id'
        WHEN len([s FOR s IN scores IF s IS NOT NULL
                  AND (NOT regexp_full_match(s, '-?[0-9]+') OR TRY_CAST(s AS INTEGER) IS NULL)]) > 0 THEN 'bad_number'
        ELSE 'ok' END AS status
    FROM picked)
SELECT file_id, line_no, status, kept[1] AS protein1, kept[2] AS protein2, CAST(kept[3] AS INTEGER) AS coexpression,
       CAST(kept[4] AS INTEGER) AS experiments, CAST(kept[5] AS INTEGER) AS database
FROM (SELECT *, if(status = 'ok', fields[1:2] || scores, NULL) AS kept FROM judged)
