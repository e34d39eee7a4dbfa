-- uses: document_tokens, document_top_pairs
WITH neighbours AS MATERIALIZED (
    SELECT doc_id, lang, place, word AS w1,
        lead(word) OVER (PARTITION BY doc_id ORDER BY place) AS w2
    FROM document_tokens
), texts AS (
    SELECT doc_id, list(word ORDER BY place) AS words FROM document_tokens GROUP BY doc_id
)
SELECT doc_id, place::INT AS token_index, lang, w1, w2, rank,
    coalesce(array_to_string(words[greatest(place - 5, 1):place - 1], ' '), '') AS left_context,
    coalesce(array_to_string(words[place + 2:place + 6], ' '), '') AS right_context
FROM neighbours JOIN document_top_pairs USING (lang, w1, w2) JOIN texts USING (doc_id)
