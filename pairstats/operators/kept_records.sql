-- uses: parse_records, stopword_sets
SELECT *
FROM parse_records r
ANTI JOIN stopword_sets s1 ON s1.lang = r.lang AND s1.word = r.w1
ANTI JOIN stopword_sets s2 ON s2.lang = r.lang AND s2.word = r.w2
WHERE r.lang IN ('he', 'en')
