-- uses: pooled_scores
SELECT lang, w1, w2, c12,
    0.75::DOUBLE * count(*) OVER (PARTITION BY lang, w1) / c1 AS backoff,
    count(*) OVER (PARTITION BY lang, w2) / count(*) OVER (PARTITION BY lang) AS continuation,
    (c12 - 0.75::DOUBLE) / c1 + backoff * continuation AS probability
FROM pooled_scores
