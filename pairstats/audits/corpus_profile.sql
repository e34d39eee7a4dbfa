-- uses: pair_llr_scores, word_marginals
SELECT lang, decade, n, count(*) AS pairs, words, count(*) FILTER (c12 = 1) AS single_pairs,
    sum(c12 / n * log2(n / c12)) AS entropy_bits,
    if(count(*) > 1, regr_slope(ln(c12), ln(place)), NULL) AS zipf_slope
FROM (
    SELECT *, row_number() OVER (PARTITION BY lang, decade ORDER BY c12 DESC) AS place
    FROM pair_llr_scores
)
JOIN (SELECT lang, decade, count(*) AS words FROM word_marginals GROUP BY ALL) USING (lang, decade)
GROUP BY lang, decade, n, words
