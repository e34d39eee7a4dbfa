-- uses: pair_llr_scores
WITH firsts AS (
    SELECT lang, decade, w1 AS word, n, c1, count(*) AS followers FROM pair_llr_scores GROUP BY ALL
), seconds AS (
    SELECT lang, decade, w2 AS word, n, c2, count(*) AS leaders FROM pair_llr_scores GROUP BY ALL
)
SELECT lang, decade, word, coalesce(c1, 0) AS c1, coalesce(c2, 0) AS c2,
    coalesce(followers, 0) AS followers, coalesce(leaders, 0) AS leaders, n
FROM firsts FULL JOIN seconds USING (lang, decade, word, n)
