-- uses: pooled_scores
SELECT lang, least(w1, w2) AS word_a, greatest(w1, w2) AS word_b,
    count(*)::INT AS strong_orders, sum(llr) AS weight
FROM pooled_scores
WHERE llr >= 10.83 AND attracted AND w1 <> w2
GROUP BY ALL
