-- uses: join1_rows, read_tagged_counts
SELECT p.*, t.count AS c2
FROM join1_rows p
JOIN (SELECT *, p1 AS w2 FROM read_tagged_counts) t USING (run_id, lang, decade, w2)
WHERE t.tag = 'C2' AND t.count >= 0
