-- uses: yearly_counts
WITH pairs AS (
    SELECT lang, w1, w2, count(*)::INT AS years, sum(c12)::BIGINT AS occurrences
    FROM yearly_counts
    GROUP BY ALL
    HAVING count(*) >= 5
), calendar AS (
    SELECT *, pub_year - sum(pub_year * weight) OVER langs / sum(weight) OVER langs AS x
    FROM (SELECT DISTINCT lang, pub_year, total::DOUBLE AS weight FROM yearly_counts)
    WINDOW langs AS (PARTITION BY lang)
)
SELECT lang, w1, w2, years, occurrences,
    sum(weight * x * (1e6 * coalesce(c12, 0) / weight)) / sum(weight * x * x) AS slope
FROM pairs JOIN calendar USING (lang) LEFT JOIN yearly_counts USING (lang, w1, w2, pub_year)
GROUP BY ALL
