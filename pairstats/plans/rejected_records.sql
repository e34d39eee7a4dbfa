-- uses: record_fields
SELECT record_id, lang,
    CASE WHEN tokens = 0 THEN 'empty' WHEN w2 IS NULL THEN 'few_words'
        WHEN pub_year IS NULL THEN 'no_year' ELSE 'no_count' END AS reason,
    left(rec_value, 500) AS excerpt, length(rec_value)::INTEGER AS value_length
FROM record_fields
WHERE NOT with_key AND (w2 IS NULL OR occurrences IS NULL)
