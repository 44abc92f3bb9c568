WITH revisions AS (
    SELECT 'links' AS feed, revision_id, issued_at, received_at, withdrawn AS removal, [protein1, protein2] AS pair
    FROM link_revisions
    UNION
    SELECT 'scores', revision_id, issued_at, received_at, NOT coalesce(isfinite(rf_score), false),
           if(loci IS NULL OR gene IS NULL, NULL, [CAST(loci AS VARCHAR), gene])
    FROM score_revisions)
SELECT feed, CAST(make_timestamp(epoch_us(issued_at)) AS DATE) AS issue_day, count(*) AS revisions,
       count(*) FILTER (epoch_us(received_at) - epoch_us(issued_at) > 86400000000) AS late_revisions,
       count(*) FILTER (removal) AS removals, count(DISTINCT pair) AS pairs_touched
FROM revisions GROUP BY ALL
