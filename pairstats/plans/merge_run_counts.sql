-- uses: read_tagged_counts
WITH latest AS (
    SELECT lang, decade, p1 AS w1, p2 AS w2, arg_max(count, line_id) AS count
    FROM read_tagged_counts
    WHERE tag = 'C12' AND count > 0
    GROUP BY run_id, lang, decade, p1, p2
), totals AS (
    SELECT lang, decade, w1, w2, sum(count)::BIGINT AS c12, count(*) AS runs,
        sum(c12) OVER (PARTITION BY lang, decade, w1) AS c1,
        sum(c12) OVER (PARTITION BY lang, decade, w2) AS c2,
        sum(c12) OVER (PARTITION BY lang, decade) AS n
    FROM latest
    GROUP BY lang, decade, w1, w2
)
SELECT lang, decade,
    row_number() OVER (PARTITION BY lang, decade ORDER BY round(llr, 6) DESC, w1, w2)::INT AS rank,
    w1, w2, c12, runs, llr
FROM (SELECT *, {{log_likelihood}} AS llr FROM totals)
QUALIFY rank <= 100
