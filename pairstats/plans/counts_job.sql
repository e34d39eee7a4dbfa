-- uses: kept_records
SELECT lang, decade, tag, p1, p2, sum(occurrences)::BIGINT AS count
FROM (
    SELECT *, 'C12' AS tag, w1 AS p1, w2 AS p2 FROM kept_records
    UNION ALL SELECT *, 'C1', w1, NULL FROM kept_records
    UNION ALL SELECT *, 'C2', w2, NULL FROM kept_records
    UNION ALL SELECT *, 'N', NULL, NULL FROM kept_records
)
GROUP BY ALL
