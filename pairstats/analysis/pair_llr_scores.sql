-- uses: kept_rows
SELECT *, {{log_likelihood}} AS llr
FROM (
    SELECT lang, decade, w1, w2, sum(occurrences)::BIGINT AS c12,
        sum(c12) OVER (PARTITION BY lang, decade, w1)::BIGINT AS c1,
        sum(c12) OVER (PARTITION BY lang, decade, w2)::BIGINT AS c2,
        sum(c12) OVER (PARTITION BY lang, decade)::BIGINT AS n
    FROM kept_rows
    GROUP BY lang, decade, w1, w2
)
