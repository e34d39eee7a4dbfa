WITH fields AS (
    SELECT line_id, run_id, string_split(rtrim(line_text, chr(9)), chr(9)) AS f FROM count_lines
), typed AS (
    SELECT line_id, run_id, f[1] AS lang, try_cast(f[2] AS BIGINT) AS decade, f[3] AS tag,
        if(f[3] = 'N', NULL, f[4]) AS p1, if(f[3] = 'C12', f[5], NULL) AS p2,
        try_cast(f[-1] AS BIGINT) AS count
    FROM fields
    WHERE len(f) >= CASE f[3] WHEN 'C12' THEN 6 WHEN 'C1' THEN 5 WHEN 'C2' THEN 4 WHEN 'N' THEN 4 END
        AND regexp_full_match(f[2], '[+-]?[0-9]+') AND regexp_full_match(f[-1], '[+-]?[0-9]+')
)
SELECT * FROM typed
WHERE decade IS NOT NULL AND count IS NOT NULL
QUALIFY tag = 'C12' OR line_id = max(line_id) OVER (PARTITION BY run_id, lang, decade, tag, p1)
