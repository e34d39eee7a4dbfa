-- uses: pair_llr_scores
WITH strong AS (
    SELECT * FROM pair_llr_scores WHERE llr >= 10.83 AND c12::HUGEINT * n > c1::HUGEINT * c2
), chains AS (
    SELECT a.lang, a.decade, a.w1, a.w2, b.w2 AS w3,
        least(a.llr, b.llr) AS weak_llr, greatest(a.llr, b.llr) AS strong_llr
    FROM strong a
    JOIN strong b ON b.lang = a.lang AND b.decade = a.decade AND b.w1 = a.w2
    WHERE a.w1 <> a.w2 AND b.w1 <> b.w2 AND a.w1 <> b.w2
)
SELECT lang, decade,
    row_number() OVER (PARTITION BY lang, decade
        ORDER BY round(weak_llr, 6) DESC, round(strong_llr, 6) DESC, w1, w2, w3)::INT AS rank,
    w1, w2, w3, weak_llr, strong_llr
FROM chains
QUALIFY rank <= 100
