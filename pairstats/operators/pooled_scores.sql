-- Every pair scored over all years of its language.
-- uses: kept_rows
SELECT *, {{log_likelihood}} AS llr, c12::HUGEINT * n > c1::HUGEINT * c2 AS attracted
FROM (
    SELECT lang, w1, w2, sum(occurrences)::BIGINT AS c12,
        sum(c12) OVER (PARTITION BY lang, w1)::BIGINT AS c1,
        sum(c12) OVER (PARTITION BY lang, w2)::BIGINT AS c2,
        sum(c12) OVER (PARTITION BY lang)::BIGINT AS n
    FROM kept_rows
    GROUP BY lang, w1, w2
)
