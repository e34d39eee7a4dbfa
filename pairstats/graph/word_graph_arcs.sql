-- Every edge of the network, seen from each of its ends.
-- uses: word_graph_edges
SELECT lang, word_a AS word, word_b AS neighbour, weight FROM word_graph_edges
UNION ALL SELECT lang, word_b, word_a, weight FROM word_graph_edges
