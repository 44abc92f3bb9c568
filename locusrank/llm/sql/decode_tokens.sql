-- Each text's bytes, joined in the order of its ids. They travel as hex because string_agg takes only text.
SELECT text, count(*) AS known, unhex(string_agg(hex, '' ORDER BY position)) AS bytes
FROM encoded JOIN vocabulary USING (id)
GROUP BY text
ORDER BY text
