-- uses: pair_llr_scores
SELECT lang, decade, if(c12::HUGEINT * n > c1::HUGEINT * c2, 'attracted', 'repelled') AS direction,
    row_number() OVER (
        PARTITION BY lang, decade, direction ORDER BY round(llr, 6) DESC, w1, w2)::INT AS rank,
    w1, w2, c12 AS n11, c1 - c12 AS n12, c2 - c12 AS n21, n - c1 - c2 + c12 AS n22, llr
FROM pair_llr_scores
WHERE c12::HUGEINT * n <> c1::HUGEINT * c2
QUALIFY rank <= 100
