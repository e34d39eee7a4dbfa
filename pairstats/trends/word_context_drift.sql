-- uses: pair_llr_scores
WITH later AS (
    SELECT lang, w1 AS word, decade, w2, c12 / c1 AS p FROM pair_llr_scores WHERE c1 >= 50
), earlier AS (
    SELECT lang, word, decade + 10 AS decade, w2, p AS q FROM later
)
SELECT lang, word, decade, count(p * q) AS shared_followers,
    (sum(p * log2(2 * p / (p + coalesce(q, 0)))) + sum(q * log2(2 * q / (q + coalesce(p, 0))))) / 2
        AS divergence
FROM later FULL JOIN earlier USING (lang, word, decade, w2)
GROUP BY lang, word, decade
HAVING count(p) > 0 AND count(q) > 0
