-- uses: kept_records
WITH totals AS (
    SELECT lang, decade, w1, w2, sum(occurrences) AS c12,
        sum(c12) OVER (PARTITION BY lang, decade, w1) AS c1,
        sum(c12) OVER (PARTITION BY lang, decade, w2) AS c2,
        sum(c12) OVER (PARTITION BY lang, decade) AS n
    FROM kept_records
    GROUP BY lang, decade, w1, w2
)
SELECT lang, decade,
    row_number() OVER (PARTITION BY lang, decade ORDER BY round(llr, 6) DESC, w1, w2)::INT AS rank,
    w1, w2, llr
FROM (SELECT *, {{log_likelihood}} AS llr FROM totals)
QUALIFY rank <= 100
