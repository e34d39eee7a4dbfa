-- Every scored pair with its rank in its decade.
-- uses: pair_llr_scores
SELECT *, row_number() OVER (PARTITION BY lang, decade ORDER BY round(llr, 6) DESC, w1, w2) AS rank
FROM pair_llr_scores
