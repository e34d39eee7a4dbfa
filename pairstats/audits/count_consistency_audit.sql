-- uses: read_tagged_counts
WITH audited AS (
    SELECT * FROM read_tagged_counts
    WHERE run_id IN (SELECT run_id FROM read_tagged_counts WHERE tag = 'C12')
), faults AS (
    SELECT run_id, lang, decade, 'wrong C1' AS tag FROM audited WHERE tag IN ('C12', 'C1')
    GROUP BY run_id, lang, decade, p1
    HAVING sum(count) FILTER (audited.tag = 'C12')
        IS DISTINCT FROM sum(count) FILTER (audited.tag = 'C1')
    UNION ALL
    SELECT run_id, lang, decade, 'wrong C2' FROM audited WHERE tag IN ('C12', 'C2')
    GROUP BY run_id, lang, decade, coalesce(p2, p1)
    HAVING sum(count) FILTER (tag = 'C12') IS DISTINCT FROM sum(count) FILTER (tag = 'C2')
    UNION ALL
    SELECT run_id, lang, decade, 'repeat' FROM audited WHERE tag = 'C12'
    GROUP BY run_id, lang, decade, p1, p2
    HAVING count(*) > 1
)
SELECT run_id, lang, decade,
    sum(if(tag = 'C12', count, 0))::BIGINT AS sum_c12,
    sum(if(tag = 'C1', count, 0))::BIGINT AS sum_c1,
    sum(if(tag = 'C2', count, 0))::BIGINT AS sum_c2,
    max(count) FILTER (tag = 'N') AS n,
    count(*) FILTER (tag = 'wrong C1') AS wrong_c1,
    count(*) FILTER (tag = 'wrong C2') AS wrong_c2,
    count(*) FILTER (tag = 'repeat') AS repeated_pairs,
    coalesce(n = sum_c12 AND n = sum_c1 AND n = sum_c2, false)
        AND wrong_c1 + wrong_c2 + repeated_pairs = 0 AS consistent
FROM (SELECT * FROM audited UNION ALL BY NAME SELECT * FROM faults)
GROUP BY run_id, lang, decade
