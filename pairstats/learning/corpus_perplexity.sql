-- uses: next_word_model, counts_job
SELECT lang, decade, sum(count)::BIGINT AS occurrences,
    sum(if(seen IS NULL, 0, count))::BIGINT AS seen_occurrences,
    sum(if(continuation IS NULL, count, 0))::BIGINT AS unknown_occurrences,
    pow(2, sum(-count * log2(probability)) / (occurrences - unknown_occurrences)) AS perplexity,
    pow(2, sum(-count * log2(continuation)) / (occurrences - unknown_occurrences))
        AS baseline_perplexity
FROM (
    SELECT t.lang, t.decade, t.count, m.probability AS seen, s.continuation,
        coalesce(m.probability, coalesce(f.backoff, 1) * s.continuation) AS probability
    FROM counts_job t
    LEFT JOIN next_word_model m ON m.lang = t.lang AND m.w1 = t.p1 AND m.w2 = t.p2
    LEFT JOIN (SELECT DISTINCT lang, w1, backoff FROM next_word_model) f
        ON f.lang = t.lang AND f.w1 = t.p1
    LEFT JOIN (SELECT DISTINCT lang, w2, continuation FROM next_word_model) s
        ON s.lang = t.lang AND s.w2 = t.p2
    WHERE t.tag = 'C12'
)
GROUP BY lang, decade
