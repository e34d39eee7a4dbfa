-- uses: pooled_scores
WITH weights AS (
    SELECT lang, w1, w2, log2(c12::DOUBLE * n / (c1::DOUBLE * c2)) AS weight
    FROM pooled_scores
    WHERE attracted
), profiles AS (
    SELECT lang, w1, w2, weight / sqrt(sum(weight * weight) OVER (PARTITION BY lang, w1)) AS unit
    FROM weights
    QUALIFY count(*) OVER (PARTITION BY lang, w1) >= 5
)
SELECT a.lang, a.w1 AS word_a, b.w1 AS word_b, sum(a.unit * b.unit) AS cosine_estimate
FROM profiles a
JOIN profiles b ON b.lang = a.lang AND b.w2 = a.w2 AND a.w1 < b.w1
GROUP BY ALL
HAVING cosine_estimate >= 0.7
