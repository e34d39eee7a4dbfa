-- uses: pooled_scores
WITH sets AS (
    SELECT lang, w1, w2, count(*) OVER (PARTITION BY lang, w1) AS size
    FROM pooled_scores
    QUALIFY size >= 5
)
SELECT a.lang, a.w1 AS word_a, b.w1 AS word_b, count(*) AS shared,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sets a
JOIN sets b ON b.lang = a.lang AND b.w2 = a.w2 AND a.w1 < b.w1
GROUP BY a.lang, a.w1, b.w1, a.size, b.size
HAVING jaccard >= 0.5
