-- The non-empty rows of `lines` below the header of their file.
SELECT file_id, line_no, text, first(text) OVER file AS header
FROM (SELECT *, regexp_replace(line, '\A\x{FEFF}|\r\z', '', 'g') AS text FROM lines)
WINDOW file AS (PARTITION BY file_id ORDER BY line_no)
QUALIFY row_number() OVER file > 1 AND text <> ''
