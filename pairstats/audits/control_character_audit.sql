WITH fields AS (
    SELECT record_id, 'rec_key' AS field, rec_key AS text FROM ngram_records
    UNION ALL SELECT record_id, 'rec_value', rec_value FROM ngram_records
), pieces AS (
    SELECT *, regexp_split_to_array(text, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F]') AS pieces FROM fields
)
SELECT record_id, field, length(pieces[1])::INT AS first_index,
    unicode(substr(text, first_index + 1, 1))::INT AS first_code, (len(pieces) - 1)::INT AS removed,
    array_to_string(pieces, '') AS cleaned
FROM pieces
WHERE len(pieces) > 1
