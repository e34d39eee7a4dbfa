-- uses: score_rows
SELECT run_id, lang, decade,
    row_number() OVER (
        PARTITION BY run_id, lang, decade ORDER BY round(llr, 6) DESC, w1, w2)::INT AS rank,
    w1, w2, llr
FROM score_rows
QUALIFY rank <= 100
