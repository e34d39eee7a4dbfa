-- uses: kept_records
SELECT lang, decade, w1, w2, sum(occurrences)::BIGINT AS c12, count(*) AS records
FROM kept_records
GROUP BY ALL
