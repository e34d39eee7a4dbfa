-- uses: kept_rows, parse_records
SELECT lang, w1, w2, min(batch_no) AS first_batch, min(pub_year) AS first_year,
    sum(occurrences)::BIGINT AS occurrences
FROM kept_rows ANTI JOIN parse_records USING (lang, w1, w2)
GROUP BY ALL
