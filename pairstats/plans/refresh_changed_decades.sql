-- uses: kept_rows, ranked_scores
WITH totals AS (
    SELECT lang, decade, w1, w2, sum(occurrences) AS c12,
        sum(c12) OVER (PARTITION BY lang, decade, w1) AS c1,
        sum(c12) OVER (PARTITION BY lang, decade, w2) AS c2,
        sum(c12) OVER (PARTITION BY lang, decade) AS n
    FROM kept_rows
    WHERE batch_no < (SELECT max(batch_no) FROM pair_years)
    GROUP BY lang, decade, w1, w2
), earlier AS (
    SELECT lang, decade, w1, w2, row_number() OVER (
        PARTITION BY lang, decade ORDER BY round(llr, 6) DESC, w1, w2)::INT AS old_rank
    FROM (SELECT *, {{log_likelihood}} AS llr FROM totals)
    QUALIFY old_rank <= 100
), touched AS (
    SELECT DISTINCT lang, decade, true AS hit
    FROM kept_rows
    WHERE batch_no = (SELECT max(batch_no) FROM pair_years)
)
SELECT lang, decade, rank::INT AS rank, w1, w2, llr, hit IS NOT NULL AS refreshed, old_rank
FROM ranked_scores
LEFT JOIN earlier USING (lang, decade, w1, w2)
LEFT JOIN touched USING (lang, decade)
WHERE rank <= 100
