-- uses: parse_records
SELECT *, occurrences - latest AS excess
FROM (
    SELECT lang, w1, w2, pub_year, count(*) AS records,
        count(DISTINCT occurrences) AS distinct_counts, sum(occurrences)::BIGINT AS occurrences,
        arg_max(occurrences, record_id) AS latest
    FROM parse_records
    GROUP BY ALL
)
WHERE records >= 2
