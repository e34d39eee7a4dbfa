-- uses: similar_words, pooled_scores
SELECT lang, word_a, word_b, follower, c12 AS count_a, c2 - c12 AS count_b,
    {{log_likelihood}} AS llr,
    CASE WHEN round(llr, 6) < 10.83 THEN NULL
        WHEN c12::HUGEINT * (n - c1) > (c2 - c12)::HUGEINT * c1 THEN word_a
        ELSE word_b END AS preferred
FROM (
    SELECT s.lang, word_a, word_b, p.w2 AS follower,
        sum(if(p.w1 = word_a, p.c12, 0))::BIGINT AS c12,
        sum(p.c12)::BIGINT AS c2,
        (sum(sum(if(p.w1 = word_a, p.c12, 0))) OVER couple)::BIGINT AS c1,
        (sum(sum(p.c12)) OVER couple)::BIGINT AS n
    FROM (SELECT *, unnest([word_a, word_b]) AS w1 FROM similar_words) s
    JOIN pooled_scores p ON p.lang = s.lang AND p.w1 = s.w1
    GROUP BY s.lang, word_a, word_b, p.w2
    WINDOW couple AS (PARTITION BY s.lang, word_a, word_b)
)
