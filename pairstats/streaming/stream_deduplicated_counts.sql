-- uses: kept_rows
SELECT lang, decade, w1, w2, sum(occurrences)::BIGINT AS c12, count(*) AS rows_counted
FROM (SELECT DISTINCT * FROM kept_rows)
SEMI JOIN (SELECT row_id, min(batch_no) AS batch_no FROM pair_years GROUP BY row_id)
    USING (row_id, batch_no)
GROUP BY ALL
