-- uses: ranked_scores, yearly_counts
WITH spans AS (
    SELECT lang, w1, w2, min(pub_year) AS first_year, max(pub_year) AS last_year
    FROM yearly_counts
    SEMI JOIN (SELECT * FROM ranked_scores WHERE rank <= 100) USING (lang, w1, w2)
    GROUP BY ALL
), points AS (
    SELECT lang, w1, w2, pub_year, coalesce(c12, 0) AS occurrences,
        1e6 * coalesce(c12, 0) / years.total AS per_million
    FROM spans
    JOIN (SELECT DISTINCT lang, pub_year, total FROM yearly_counts) years USING (lang)
    LEFT JOIN yearly_counts USING (lang, w1, w2, pub_year)
    WHERE pub_year BETWEEN first_year AND last_year
)
SELECT *, avg(per_million) OVER (
    PARTITION BY lang, w1, w2 ORDER BY pub_year RANGE BETWEEN 3 PRECEDING AND 3 FOLLOWING
) AS smoothed
FROM points
