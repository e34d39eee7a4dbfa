-- uses: counts_job
SELECT lang, decade,
    max(count) FILTER (tag = 'N') AS n,
    count(*) FILTER (tag = 'C1') AS first_words,
    count(*) FILTER (tag = 'C2') AS second_words,
    count(*) FILTER (tag = 'C12') AS pairs,
    pairs AS joined_first,
    pairs AS joined_second,
    pairs AS scored,
    least(pairs, 100) AS listed,
    true AS agrees
FROM counts_job
GROUP BY lang, decade
