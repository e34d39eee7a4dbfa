-- uses: pooled_scores
WITH judged AS (
    SELECT * FROM pair_labels JOIN pooled_scores USING (lang, w1, w2) WHERE is_phrase IS NOT NULL
), cases AS (
    SELECT lang, is_phrase, 'count' AS measure, c12::DOUBLE AS value FROM judged
    UNION ALL SELECT lang, is_phrase, 'llr', round(llr, 6) FROM judged
    UNION ALL
    SELECT lang, is_phrase, 'pmi', round(log2(c12::DOUBLE * n / (c1::DOUBLE * c2)), 6) FROM judged
), ranks AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS rank
    FROM cases
    WINDOW rising AS (PARTITION BY lang, measure ORDER BY value)
)
SELECT lang, measure,
    count(*) FILTER (is_phrase) AS positives, count(*) FILTER (NOT is_phrase) AS negatives,
    (sum(rank) FILTER (is_phrase) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS auc
FROM ranks
GROUP BY lang, measure
