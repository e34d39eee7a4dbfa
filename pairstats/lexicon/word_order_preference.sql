-- uses: kept_rows
WITH decades AS (
    SELECT lang, least(w1, w2) AS word_a, greatest(w1, w2) AS word_b, decade,
        sum(if(w1 < w2, occurrences, 0)) AS ahead, sum(if(w1 > w2, occurrences, 0)) AS behind
    FROM kept_rows
    GROUP BY ALL
), couples AS (
    SELECT lang, word_a, word_b, sum(ahead)::BIGINT AS forward, sum(behind)::BIGINT AS backward,
        list(ahead > behind ORDER BY decade) FILTER (ahead <> behind) AS leads
    FROM decades
    GROUP BY ALL
)
SELECT lang, word_a, word_b, forward, backward, forward / (forward + backward) AS forward_share,
    coalesce(len(list_filter(leads, lambda x, i: i > 1 AND x <> leads[i - 1])), 0)::INT AS flips
FROM couples
WHERE forward > 0 AND backward > 0
