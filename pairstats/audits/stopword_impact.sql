-- uses: stopword_sets, valid_rows
WITH hits AS (
    SELECT lang, w1 AS word, occurrences, w1 = w2 OR NOT w2_listed AS alone FROM valid_rows
    UNION ALL SELECT lang, w2, occurrences, NOT w1_listed FROM valid_rows WHERE w1 <> w2
), totals AS (
    SELECT lang, sum(occurrences) AS total FROM valid_rows GROUP BY lang
)
SELECT lang, word, count(hits.occurrences) AS rows_hit,
    coalesce(sum(hits.occurrences), 0)::BIGINT AS occurrences,
    coalesce(sum(hits.occurrences) FILTER (alone), 0)::BIGINT AS regained,
    coalesce(sum(hits.occurrences) / max(total), 0) AS share
FROM stopword_sets LEFT JOIN hits USING (lang, word) LEFT JOIN totals USING (lang)
GROUP BY lang, word
