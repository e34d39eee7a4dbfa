-- Every token of the documents with its place, and whether it is one of the commonest 25.
WITH tokens AS (
    SELECT doc_id, lang, lower(unnest(runs)) AS word, generate_subscripts(runs, 1) AS place
    FROM (SELECT doc_id, lang, regexp_extract_all(text, '\p{L}+') AS runs FROM documents)
    WHERE lang IS NOT NULL
), words AS (
    SELECT lang, word,
        row_number() OVER (PARTITION BY lang ORDER BY count(*) DESC, word) <= 25 AS is_stopword
    FROM tokens
    GROUP BY lang, word
)
SELECT * FROM tokens JOIN words USING (lang, word)
