-- The usable yearly counts, and which of their words are stopwords.
-- uses: stopword_sets
SELECT y.*, (pub_year // 10 * 10)::BIGINT AS decade,
    s1.word IS NOT NULL AS w1_listed, s2.word IS NOT NULL AS w2_listed
FROM pair_years y
LEFT JOIN stopword_sets s1 ON s1.lang = y.lang AND s1.word = y.w1
LEFT JOIN stopword_sets s2 ON s2.lang = y.lang AND s2.word = y.w2
WHERE w1 <> '' AND w2 <> '' AND pub_year BETWEEN 1400 AND 2099 AND occurrences > 0
