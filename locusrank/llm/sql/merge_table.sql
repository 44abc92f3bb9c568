-- Two tokens merge if their bytes together are a token. Its id is the rank of the merge.
CREATE TABLE merges AS
SELECT head.id AS token, tail.id AS next_token, whole.id AS rank
FROM (SELECT id, bytes, unnest(range(1, octet_length(bytes))) AS cut FROM vocabulary) AS whole
JOIN vocabulary AS head ON head.bytes = whole.bytes[:cut]
JOIN vocabulary AS tail ON tail.bytes = whole.bytes[cut + 1:]
