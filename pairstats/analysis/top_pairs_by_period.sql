-- uses: kept_rows
WITH periods AS (
    SELECT *, 'year' AS grain, pub_year AS period_start FROM kept_rows
    UNION ALL SELECT *, 'century', pub_year // 100 * 100 FROM kept_rows
    UNION ALL SELECT *, 'all', 0 FROM kept_rows
), totals AS (
    SELECT lang, grain, period_start, w1, w2, sum(occurrences)::BIGINT AS c12,
        sum(c12) OVER (PARTITION BY lang, grain, period_start, w1) AS c1,
        sum(c12) OVER (PARTITION BY lang, grain, period_start, w2) AS c2,
        sum(c12) OVER (PARTITION BY lang, grain, period_start) AS n
    FROM periods
    GROUP BY lang, grain, period_start, w1, w2
)
SELECT lang, grain, period_start,
    row_number() OVER (
        PARTITION BY lang, grain, period_start ORDER BY round(llr, 6) DESC, w1, w2)::INT AS rank,
    w1, w2, c12, llr
FROM (SELECT *, {{log_likelihood}} AS llr FROM totals)
QUALIFY rank <= 100
