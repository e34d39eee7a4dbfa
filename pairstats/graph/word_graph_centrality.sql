-- uses: word_graph_arcs
WITH RECURSIVE words AS MATERIALIZED (
    SELECT lang, word, count(*) AS degree, sum(weight) AS strength,
        count(*) OVER (PARTITION BY lang) AS size
    FROM word_graph_arcs
    GROUP BY lang, word
), flows AS MATERIALIZED (
    SELECT * FROM word_graph_arcs JOIN words USING (lang, word)
), steps AS (
    SELECT 0 AS step, lang, word, 1 / size AS centrality FROM words
    UNION ALL
    SELECT step + 1, lang, neighbour,
        0.15::DOUBLE / size + 0.85 * sum(centrality * weight / strength)
    FROM steps JOIN flows USING (lang, word)
    WHERE step < 20
    GROUP BY step, lang, neighbour, size
)
SELECT lang, word, degree, strength, centrality
FROM steps JOIN words USING (lang, word)
WHERE step = 20
