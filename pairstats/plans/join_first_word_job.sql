-- uses: read_tagged_counts
SELECT run_id, lang, decade, p1 AS w1, p.p2 AS w2, p.count AS c12, t.count AS c1
FROM read_tagged_counts p
JOIN read_tagged_counts t USING (run_id, lang, decade, p1)
WHERE p.tag = 'C12' AND t.tag = 'C1' AND t.count >= 0
