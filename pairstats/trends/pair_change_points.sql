-- uses: yearly_counts
WITH candidates AS MATERIALIZED (
    SELECT lang, w1, w2, c.pub_year AS change_year,
        min(y.pub_year) AS first_year, max(y.pub_year) AS last_year,
        sum(y.c12) FILTER (y.pub_year < c.pub_year) AS c12, sum(y.c12) AS c2
    FROM yearly_counts c JOIN yearly_counts y USING (lang, w1, w2)
    GROUP BY ALL
    HAVING count(*) >= 10 AND c.pub_year > min(y.pub_year)
), tables AS (
    SELECT lang, w1, w2, change_year, c12, c2,
        sum(total) FILTER (pub_year < change_year) AS c1, sum(total) AS n
    FROM candidates JOIN (SELECT DISTINCT lang, pub_year, total FROM yearly_counts) USING (lang)
    WHERE pub_year BETWEEN first_year AND last_year
    GROUP BY ALL
)
SELECT lang, w1, w2, change_year, llr, c12 / c1 AS rate_before, (c2 - c12) / (n - c1) AS rate_after
FROM (SELECT *, {{log_likelihood}} AS llr FROM tables)
QUALIFY row_number() OVER (PARTITION BY lang, w1, w2 ORDER BY round(llr, 6) DESC, change_year) = 1
