-- uses: pair_llr_scores
SELECT lang, decade, w1, w2, c12,
    c1::DOUBLE * c2 / n AS expected,
    log2(c12 / expected) AS pmi,
    if(c12 = n, 1, pmi / log2(n / c12)) AS npmi,
    (c12 - expected) / sqrt(c12) AS t_score,
    2 * c12::DOUBLE / (c1::DOUBLE + c2) AS dice,
    n * pow(c12::HUGEINT * n - c1::HUGEINT * c2, 2)
        / nullif(c1::DOUBLE * c2 * (n - c1) * (n - c2), 0) AS chi_square
FROM pair_llr_scores
