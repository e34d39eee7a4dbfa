-- uses: ranked_scores
WITH earlier AS (
    SELECT lang, decade + 10 AS decade, w1, w2, rank AS previous_rank FROM ranked_scores
), compared AS (
    SELECT lang, decade FROM ranked_scores INTERSECT SELECT lang, decade FROM earlier
)
SELECT lang, decade, w1, w2, rank, previous_rank,
    CASE WHEN rank <= 100 AND previous_rank <= 100 THEN 'stayed' WHEN rank <= 100 THEN 'entered'
        ELSE 'left' END AS status
FROM ranked_scores FULL JOIN earlier USING (lang, decade, w1, w2) JOIN compared USING (lang, decade)
WHERE rank <= 100 OR previous_rank <= 100
