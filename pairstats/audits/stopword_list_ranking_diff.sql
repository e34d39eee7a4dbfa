-- uses: top_pairs_full_run, top_pairs_custom_stopwords
SELECT lang, decade, w1, w2, s.rank AS standard_rank, s.llr AS standard_llr,
    c.rank AS custom_rank, c.llr AS custom_llr,
    CASE WHEN c.rank IS NULL THEN 'standard_only' WHEN s.rank IS NULL THEN 'custom_only'
        ELSE 'both' END AS status
FROM top_pairs_full_run s FULL JOIN top_pairs_custom_stopwords c USING (lang, decade, w1, w2)
WHERE lang IN (SELECT lang FROM custom_stopword_lines)
