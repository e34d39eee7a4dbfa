-- uses: word_graph_edges, word_graph_arcs
WITH wedges AS MATERIALIZED (
    SELECT lang, word, x.neighbour AS word_a, y.neighbour AS word_b
    FROM word_graph_arcs x JOIN word_graph_arcs y USING (lang, word)
    WHERE x.neighbour < y.neighbour
), closed AS (
    SELECT lang, word, count(*) AS found
    FROM wedges JOIN word_graph_edges USING (lang, word_a, word_b)
    GROUP BY ALL
)
SELECT lang, word, degree, coalesce(found, 0) AS triangles,
    2 * triangles / nullif(degree * (degree - 1), 0) AS coefficient
FROM (SELECT lang, word, count(*) AS degree FROM word_graph_arcs GROUP BY ALL)
LEFT JOIN closed USING (lang, word)
