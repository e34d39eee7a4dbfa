-- uses: kept_records, kept_rows
WITH counts AS (
    SELECT lang, decade, w1, w2, sum(in_records)::BIGINT AS c12, sum(in_feed)::BIGINT AS count_feed
    FROM (
        SELECT lang, decade, w1, w2, occurrences AS in_records, 0 AS in_feed FROM kept_records
        UNION ALL SELECT lang, decade, w1, w2, 0, occurrences FROM kept_rows
    )
    GROUP BY ALL
), tables AS (
    SELECT *, sum(c12) OVER decades AS c1, c12 + count_feed AS c2,
        sum(c12 + count_feed) OVER decades AS n
    FROM counts
    WINDOW decades AS (PARTITION BY lang, decade)
)
SELECT lang, decade, if(c12 * (n - c1) > count_feed * c1, 'records', 'feed') AS typical_of,
    row_number() OVER (
        PARTITION BY lang, decade, typical_of ORDER BY round(llr, 6) DESC, w1, w2)::INT AS rank,
    w1, w2, c12 AS count_records, count_feed, llr
FROM (SELECT *, {{log_likelihood}} AS llr FROM tables)
WHERE c1 > 0 AND c1 < n AND c12 * (n - c1) <> count_feed * c1
QUALIFY rank <= 100
