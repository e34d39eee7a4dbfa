-- uses: ranked_scores
SELECT lang, decade,
    CASE WHEN hebrew AND latin THEN 'mixed' WHEN hebrew THEN 'hebrew' WHEN latin THEN 'latin'
        ELSE 'none' END AS script,
    count(*) AS pairs, sum(c12)::BIGINT AS occurrences, sum(c12) / max(n) AS share,
    count(*) FILTER (rank <= 100) AS listed
FROM (
    SELECT *, regexp_matches(w1 || w2, '[\x{05D0}-\x{05EA}]') AS hebrew,
        regexp_matches(w1 || w2, '[A-Za-z]') AS latin
    FROM ranked_scores
)
GROUP BY ALL
