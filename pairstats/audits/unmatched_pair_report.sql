-- uses: read_tagged_counts, join1_rows, join2_rows
WITH wanted AS (
    SELECT 'join1' AS stage, run_id, lang, decade, 'C1' AS tag, p1 AS word, 0 AS lowest
    FROM read_tagged_counts
    WHERE tag = 'C12'
    UNION ALL SELECT 'join2', run_id, lang, decade, 'C2', w2, 0 FROM join1_rows
    UNION ALL SELECT 'llr', run_id, lang, decade, 'N', '', 1 FROM join2_rows
)
SELECT stage, run_id, lang, decade, count(*) AS pairs_in,
    count(*) FILTER (count IS NULL) AS missing, count(*) FILTER (count < lowest) AS unusable,
    count(*) FILTER (count >= lowest) AS matched
FROM wanted
LEFT JOIN (SELECT *, coalesce(p1, '') AS word FROM read_tagged_counts)
    USING (run_id, lang, decade, tag, word)
GROUP BY ALL
