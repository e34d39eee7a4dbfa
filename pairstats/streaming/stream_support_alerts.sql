-- uses: kept_rows
SELECT lang, decade, w1, w2, min(batch_no) AS alert_batch, min(running)::BIGINT AS c12_at_alert
FROM (
    SELECT *, sum(occurrences) OVER (PARTITION BY lang, decade, w1, w2 ORDER BY batch_no) AS running
    FROM kept_rows
)
WHERE running >= 100
GROUP BY ALL
