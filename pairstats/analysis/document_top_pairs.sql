-- uses: document_tokens
WITH totals AS (
    SELECT a.lang, a.word AS w1, b.word AS w2, count(*) AS c12, count(DISTINCT a.doc_id) AS docs,
        sum(c12) OVER (PARTITION BY a.lang, a.word) AS c1,
        sum(c12) OVER (PARTITION BY a.lang, b.word) AS c2,
        sum(c12) OVER (PARTITION BY a.lang) AS n
    FROM document_tokens a
    JOIN document_tokens b ON b.doc_id = a.doc_id AND b.place = a.place + 1
    WHERE NOT a.is_stopword AND NOT b.is_stopword
    GROUP BY a.lang, a.word, b.word
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY round(llr, 6) DESC, w1, w2)::INT AS rank,
    w1, w2, c12, docs, llr
FROM (SELECT *, {{log_likelihood}} AS llr FROM totals)
QUALIFY rank <= 100
