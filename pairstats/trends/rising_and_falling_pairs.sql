-- uses: pair_llr_scores
WITH later AS (
    SELECT lang, decade, w1, w2, c12 AS count, n AS total FROM pair_llr_scores
), earlier AS (
    SELECT * REPLACE (decade + 10 AS decade) FROM later
), tables AS (
    SELECT lang, decade, w1, w2, coalesce(l.count, 0) AS c12, coalesce(e.count, 0) AS count_before,
        a AS c1, c12 + count_before AS c2, a + b AS n,
        c12::HUGEINT * b - count_before::HUGEINT * a AS lead
    FROM later l FULL JOIN earlier e USING (lang, decade, w1, w2)
    JOIN (SELECT DISTINCT lang, decade, total AS a FROM later) USING (lang, decade)
    JOIN (SELECT DISTINCT lang, decade, total AS b FROM earlier) USING (lang, decade)
)
SELECT lang, decade, if(lead > 0, 'rising', 'falling') AS direction,
    row_number() OVER (
        PARTITION BY lang, decade, direction ORDER BY round(llr, 6) DESC, w1, w2)::INT AS rank,
    w1, w2, c12 AS count_now, count_before, llr
FROM (SELECT *, {{log_likelihood}} AS llr FROM tables WHERE lead <> 0)
QUALIFY rank <= 100
