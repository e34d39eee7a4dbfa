-- uses: kept_rows
WITH windows AS (
    SELECT m.lang, m.decade, w1, w2, occurrences
    FROM (SELECT DISTINCT lang, decade FROM kept_rows) m
    JOIN kept_rows k ON k.lang = m.lang AND abs(k.decade - m.decade) <= 10
), totals AS (
    SELECT lang, decade, w1, w2, sum(occurrences)::BIGINT AS c12,
        sum(c12) OVER (PARTITION BY lang, decade, w1) AS c1,
        sum(c12) OVER (PARTITION BY lang, decade, w2) AS c2,
        sum(c12) OVER (PARTITION BY lang, decade) AS n
    FROM windows
    GROUP BY lang, decade, w1, w2
)
SELECT lang, decade,
    row_number() OVER (PARTITION BY lang, decade ORDER BY round(llr, 6) DESC, w1, w2)::INT AS rank,
    w1, w2, c12, llr
FROM (SELECT *, {{log_likelihood}} AS llr FROM totals)
QUALIFY rank <= 100
