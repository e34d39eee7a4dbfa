-- uses: pooled_scores
SELECT lang, word, side,
    row_number() OVER (
        PARTITION BY lang, word, side ORDER BY round(llr, 6) DESC, partner)::INT AS rank,
    partner, c12, llr
FROM (
    SELECT *, w1 AS word, 'right' AS side, w2 AS partner FROM pooled_scores
    UNION ALL SELECT *, w2, 'left', w1 FROM pooled_scores
)
WHERE attracted
QUALIFY rank <= 10
