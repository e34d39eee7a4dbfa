-- uses: ranked_scores
SELECT lang, decade, rank::INT AS rank, w1, w2, c12, llr FROM ranked_scores WHERE rank <= 100
