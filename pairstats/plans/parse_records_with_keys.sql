-- uses: record_fields, parse_records
SELECT k.record_id, k.lang, k.w1, k.w2, k.pub_year, k.decade, k.occurrences,
    p.record_id IS NULL AS changed
FROM record_fields k
LEFT JOIN parse_records p ON p.record_id = k.record_id AND p.w1 = k.w1 AND p.w2 = k.w2
    AND p.pub_year = k.pub_year AND p.occurrences = k.occurrences
WHERE k.with_key AND k.w2 IS NOT NULL AND k.occurrences IS NOT NULL
