-- Every pair's count per year, beside the year's total.
-- uses: kept_rows
SELECT lang, w1, w2, pub_year, sum(occurrences)::BIGINT AS c12,
    sum(c12) OVER (PARTITION BY lang, pub_year)::BIGINT AS total
FROM kept_rows
GROUP BY lang, w1, w2, pub_year
