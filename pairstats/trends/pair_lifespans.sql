-- uses: pair_llr_scores
WITH strong AS (
    SELECT *, lag(decade) OVER history IS DISTINCT FROM decade - 10 AS starts
    FROM pair_llr_scores
    WHERE llr >= 10.83 AND c12::HUGEINT * n > c1::HUGEINT * c2
    WINDOW history AS (PARTITION BY lang, w1, w2 ORDER BY decade)
)
SELECT lang, w1, w2, min(decade) AS first_decade, max(decade) AS last_decade,
    sum(c12)::BIGINT AS occurrences,
    first(decade ORDER BY round(llr, 6) DESC, decade) AS peak_decade,
    first(llr ORDER BY round(llr, 6) DESC, decade) AS peak_llr
FROM (
    SELECT *, sum(starts::INT) OVER (PARTITION BY lang, w1, w2 ORDER BY decade) AS stretch
    FROM strong
)
GROUP BY lang, w1, w2, stretch
