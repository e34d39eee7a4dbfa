-- uses: kept_rows
SELECT lang, decade, w1, w2, sum(occurrences)::BIGINT AS c12,
    min(batch_no) AS first_batch, max(batch_no) AS last_batch
FROM kept_rows
GROUP BY ALL
