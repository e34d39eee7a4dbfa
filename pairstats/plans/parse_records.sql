-- uses: record_fields
SELECT record_id, lang, w1, w2, pub_year, decade, occurrences
FROM record_fields
WHERE NOT with_key AND w2 IS NOT NULL AND occurrences IS NOT NULL
