-- uses: pair_llr_scores
WITH shares AS (
    SELECT lang, decade, w1, w2, c12 / n AS p FROM pair_llr_scores
), against AS MATERIALIZED (
    SELECT * FROM shares JOIN (SELECT DISTINCT lang, decade AS other FROM shares) USING (lang)
    WHERE other <> decade
)
SELECT lang, least(decade, other) AS decade_a, greatest(decade, other) AS decade_b,
    count(q) // 2 AS shared_pairs, count(q) / (2 * count(*) - count(q)) AS jaccard,
    sum(p * log2(2 * p / (p + coalesce(q, 0)))) / 2 AS divergence
FROM against
LEFT JOIN (SELECT lang, decade AS other, w1, w2, p AS q FROM shares) USING (lang, other, w1, w2)
GROUP BY ALL
