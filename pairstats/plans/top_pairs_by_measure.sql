-- uses: kept_records
WITH totals AS (
    SELECT lang, decade, w1, w2, sum(occurrences) AS c12,
        sum(c12) OVER (PARTITION BY lang, decade, w1) AS c1,
        sum(c12) OVER (PARTITION BY lang, decade, w2) AS c2,
        sum(c12) OVER (PARTITION BY lang, decade) AS n
    FROM kept_records
    GROUP BY lang, decade, w1, w2
), scored AS (
    SELECT *, 'dice' AS measure, 2 * c12 / (c1 + c2) AS score FROM totals
    UNION ALL
    SELECT *, 'pmi', log2(c12 * n / (c1 * c2)) FROM totals
    UNION ALL
    SELECT *, 't_score', (c12 * n - c1 * c2) / n / sqrt(c12) FROM totals
)
SELECT lang, decade, measure,
    row_number() OVER (
        PARTITION BY lang, decade, measure ORDER BY round(score, 6) DESC, w1, w2
    )::INT AS rank,
    w1, w2, c12::BIGINT AS c12, score
FROM scored
WHERE c12 >= 5
QUALIFY rank <= 100
