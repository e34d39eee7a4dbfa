-- The well-formed lines of scores.
SELECT run_id, f[1] AS lang, try_cast(f[2] AS BIGINT) AS decade, f[3] AS w1, f[4] AS w2,
    try_cast(f[5] AS DOUBLE) AS llr
FROM (SELECT run_id, string_split(rtrim(line_text, chr(9)), chr(9)) AS f FROM score_lines)
WHERE len(f) = 5 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND decade IS NOT NULL
    AND regexp_full_match(f[5], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(llr)
