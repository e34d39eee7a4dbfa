-- uses: stopword_sets
WITH cutoffs AS (
    SELECT b.batch_no, max(e.counted_at) - INTERVAL 48 HOUR AS cutoff
    FROM (SELECT DISTINCT batch_no FROM pair_years) b
    LEFT JOIN pair_years e ON e.batch_no < b.batch_no
    GROUP BY ALL
), classed AS (
    SELECT y.lang, counted_at::DATE AS counted_day, occurrences,
        CASE WHEN counted_at < cutoff THEN 'late'
            WHEN NOT coalesce(w1 <> '' AND w2 <> '' AND pub_year BETWEEN 1400 AND 2099
                AND occurrences > 0, false) THEN 'invalid'
            WHEN s1.word IS NOT NULL OR s2.word IS NOT NULL THEN 'stopword'
            ELSE 'kept' END AS class
    FROM pair_years y
    JOIN cutoffs USING (batch_no)
    LEFT JOIN stopword_sets s1 ON s1.lang = y.lang AND s1.word = y.w1
    LEFT JOIN stopword_sets s2 ON s2.lang = y.lang AND s2.word = y.w2
    WHERE counted_at IS NOT NULL
)
SELECT lang, counted_day, count(*) FILTER (class = 'late') AS late_rows,
    count(*) FILTER (class = 'invalid') AS invalid_rows,
    count(*) FILTER (class = 'stopword') AS stopword_rows,
    count(*) FILTER (class = 'kept') AS kept_rows,
    sum(if(class = 'kept', occurrences, 0))::BIGINT AS kept_occurrences
FROM classed
GROUP BY ALL
