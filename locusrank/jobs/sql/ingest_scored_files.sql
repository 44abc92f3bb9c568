WITH lines AS (FROM scored_lines),
marked AS (
    SELECT *, if(contains(header, chr(9)), chr(9), ',') AS mark,
           replace('("([^"]|"")*"|[^";][^;]*|);', ';', mark) AS field_pattern
    FROM ($lines_with_headers)),
split AS (
    SELECT *, [[nullif(nullif(trim(if(f[1] = '"', replace(f[2:-3], '""', '"'), f[:-2]), ' '), ''), 'NA')
                FOR f IN regexp_extract_all(part || mark, field_pattern)] FOR part IN [header, text]] AS parts,
           parts[1] AS names, parts[2] AS fields
    FROM marked),
picked AS (
    SELECT *, [fields[list_position(names, name)] FOR name IN ['loci', 'Gene', 'Training_Score']]
              || [fields[4]] AS found
    FROM split),
judged AS (
    SELECT *, CASE
        WHEN len(names) < 4 OR NOT list_has_all(names, ['loci', 'Gene', 'Training_Score']) THEN 'missing_column'
        WHEN text = header THEN 'repeated_header'
        WHEN NOT regexp_full_match(text || mark, '(' || field_pattern || ')*') OR len(fields) <> len(names)
            THEN 'bad_shape'
        WHEN NOT regexp_full_match(found[1], '-?[0-9]+')
             OR found[1] IS NOT NULL AND TRY_CAST(found[1] AS BIGINT) IS NULL THEN 'bad_number'
        WHEN len([s FOR s IN found[3:4] IF NOT regexp_full_match(s, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                  OR NOT isfinite(TRY_CAST(s AS DOUBLE))]) > 0 THEN 'bad_number'
        ELSE 'ok' END AS status
    FROM picked)
SELECT file_id, line_no, status, CAST(kept[1] AS BIGINT) AS loci, kept[2] AS gene,
       CAST(kept[3] AS DOUBLE) AS training_score, CAST(kept[4] AS DOUBLE) AS rf_score
FROM (SELECT *, if(status = 'ok', found, NULL) AS kept FROM judged)
