-- uses: join2_rows, read_tagged_counts
SELECT *, {{log_likelihood}} AS llr
FROM (
    SELECT p.*, t.count AS n
    FROM join2_rows p
    JOIN read_tagged_counts t USING (run_id, lang, decade)
    WHERE t.tag = 'N' AND t.count > 0
)
