-- uses: kept_rows
WITH uses AS (
    SELECT lang, w1 AS word, w2 AS follower, NULL AS leader, decade, occurrences FROM kept_rows
    UNION ALL SELECT lang, w2, NULL, w1, decade, occurrences FROM kept_rows
), words AS (
    SELECT lang, word, count(DISTINCT follower) AS followers, count(DISTINCT leader) AS leaders,
        sum(occurrences) / sum(sum(occurrences)) OVER (PARTITION BY lang) AS share,
        count(DISTINCT decade)::INT AS decades
    FROM uses
    GROUP BY lang, word
)
SELECT lang,
    row_number() OVER (PARTITION BY lang ORDER BY followers + leaders DESC, word)::INT AS rank,
    word, followers, leaders, share, decades
FROM words
QUALIFY rank <= 100
