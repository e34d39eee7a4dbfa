-- uses: pair_llr_scores
WITH measures AS (
    SELECT lang, decade, c12, round(llr, 6) AS llr,
        round(log2(c12::DOUBLE * n / (c1::DOUBLE * c2)), 6) AS pmi
    FROM pair_llr_scores
), ranks AS (
    SELECT lang, decade,
        (rank() OVER l + count(*) OVER l) / 2 AS by_llr,
        (rank() OVER c + count(*) OVER c) / 2 AS by_count,
        (rank() OVER p + count(*) OVER p) / 2 AS by_pmi
    FROM measures
    WINDOW l AS (PARTITION BY lang, decade ORDER BY llr),
        c AS (PARTITION BY lang, decade ORDER BY c12),
        p AS (PARTITION BY lang, decade ORDER BY pmi)
)
SELECT lang, decade, count(*) AS pairs,
    nullif(corr(by_llr, by_count), 'nan'::DOUBLE) AS llr_vs_count,
    nullif(corr(by_llr, by_pmi), 'nan'::DOUBLE) AS llr_vs_pmi,
    nullif(corr(by_pmi, by_count), 'nan'::DOUBLE) AS pmi_vs_count
FROM ranks
GROUP BY ALL
