-- uses: kept_rows, pair_llr_scores
WITH support AS (
    SELECT lang, decade, w1, w2, sum(if(volume_count > 0, volume_count, 0))::BIGINT AS volumes,
        count(DISTINCT pub_year)::INT AS years
    FROM kept_rows
    GROUP BY ALL
)
SELECT lang, decade,
    row_number() OVER (PARTITION BY lang, decade ORDER BY round(llr, 6) DESC, w1, w2)::INT AS rank,
    w1, w2, c12, volumes, years, llr
FROM pair_llr_scores JOIN support USING (lang, decade, w1, w2)
WHERE volumes >= 10 AND years >= 3
QUALIFY rank <= 100
