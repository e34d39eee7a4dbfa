-- The well-formed lines of the first join.
SELECT run_id, f[1] AS lang, f[2]::BIGINT AS decade, f[3] AS w1, f[4] AS w2,
    f[5]::BIGINT AS c12, f[6]::BIGINT AS c1
FROM (SELECT run_id, string_split(line_text, chr(9)) AS f FROM join1_lines)
WHERE len(list_filter([f[2], f[5], f[6]], lambda x:
    regexp_full_match(x, '[+-]?[0-9]+') AND try_cast(x AS BIGINT) IS NOT NULL)) = 3
