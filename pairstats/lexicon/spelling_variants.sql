-- Edits are counted in code points, so words are compared piece by piece around each position.
-- uses: kept_rows
WITH words AS (
    SELECT lang, word, sum(occurrences)::BIGINT AS frequency
    FROM (SELECT lang, unnest([w1, w2]) AS word, occurrences FROM kept_rows)
    WHERE length(word) >= 4
    GROUP BY ALL
), cuts AS (
    SELECT *, left(word, cut) AS head,
        unnest([substr(word, cut + 1), substr(word, cut + 2)]) AS tail
    FROM (SELECT *, unnest(range(length(word) + 1)) AS cut FROM words)
)
SELECT DISTINCT ON (w.lang, w.word)
    w.lang, w.word, w.frequency, s.word AS standard, s.frequency AS standard_frequency
FROM cuts w JOIN cuts s USING (lang, head, tail)
WHERE s.frequency >= 10 * w.frequency::HUGEINT
ORDER BY w.lang, w.word, s.frequency DESC, s.word
