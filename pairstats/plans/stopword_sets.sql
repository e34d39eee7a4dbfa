SELECT lang, word, count(*) AS entries
FROM (
    SELECT lang, regexp_replace(line_text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS word
    FROM stopword_lines
)
WHERE word <> '' AND NOT starts_with(word, '#')
GROUP BY ALL
