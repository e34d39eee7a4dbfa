-- The fields of every raw record, read without and with its key; null where not found.
WITH texts AS (
    SELECT record_id, lang, rec_value, with_key,
        [if(with_key, rec_key, NULL), rec_value] AS texts
    FROM ngram_records, (VALUES (false), (true)) AS modes(with_key)
), tokens AS (
    SELECT *, flatten(list_transform(texts, lambda text: regexp_extract_all(
        regexp_replace(coalesce(text, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
        '[^ \t\n\x0B\f\r]+'))) AS tokens
    FROM texts
), typed AS (
    SELECT *, list_transform(tokens, lambda token:
        if(regexp_full_match(token, '[+-]?[0-9]+'), try_cast(token AS BIGINT), NULL)) AS numbers
    FROM tokens
), located AS (
    SELECT *,
        list_filter(tokens, lambda token, place: numbers[place] IS NULL) AS words,
        list_position(list_transform(numbers, lambda x: x BETWEEN 1400 AND 2099), true) AS year_at
    FROM typed
)
SELECT record_id, lang, rec_value, with_key, len(tokens) AS tokens,
    words[1] AS w1, words[2] AS w2,
    numbers[year_at]::INTEGER AS pub_year, numbers[year_at] // 10 * 10 AS decade,
    list_filter(numbers, lambda x, place: place > year_at AND x > 0)[1] AS occurrences
FROM located
