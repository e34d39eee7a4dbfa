-- uses: parse_records, stopword_sets
WITH listed AS (
    SELECT lang, regexp_replace(line_text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS word
    FROM custom_stopword_lines
    WHERE word <> '' AND NOT starts_with(word, '#')
    UNION
    SELECT lang, word FROM stopword_sets WHERE lang NOT IN (SELECT lang FROM custom_stopword_lines)
), totals AS (
    SELECT r.lang, decade, w1, w2, sum(occurrences) AS c12,
        sum(c12) OVER (PARTITION BY r.lang, decade, w1) AS c1,
        sum(c12) OVER (PARTITION BY r.lang, decade, w2) AS c2,
        sum(c12) OVER (PARTITION BY r.lang, decade) AS n
    FROM parse_records r
    ANTI JOIN listed s1 ON s1.lang = r.lang AND s1.word = r.w1
    ANTI JOIN listed s2 ON s2.lang = r.lang AND s2.word = r.w2
    WHERE r.lang IN ('he', 'en')
    GROUP BY r.lang, decade, w1, w2
)
SELECT lang, decade,
    row_number() OVER (PARTITION BY lang, decade ORDER BY round(llr, 6) DESC, w1, w2)::INT AS rank,
    w1, w2, llr
FROM (SELECT *, {{log_likelihood}} AS llr FROM totals)
QUALIFY rank <= 100
