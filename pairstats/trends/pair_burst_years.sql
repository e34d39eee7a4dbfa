-- uses: yearly_counts
WITH years AS (
    SELECT DISTINCT lang, pub_year, total FROM yearly_counts
), before AS MATERIALIZED (
    SELECT y.lang, y.pub_year, sum(e.total) AS total_before
    FROM years y JOIN years e ON e.lang = y.lang AND y.pub_year - e.pub_year BETWEEN 1 AND 10
    GROUP BY ALL
), established AS MATERIALIZED (
    SELECT lang, w1, w2, y.pub_year, y.c12 AS occurrences, y.total, sum(e.c12)::BIGINT AS baseline
    FROM yearly_counts y JOIN yearly_counts e USING (lang, w1, w2)
    WHERE y.c12 >= 20 AND y.pub_year - e.pub_year BETWEEN 1 AND 10
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT lang, w1, w2, pub_year, occurrences, baseline,
    (occurrences / total) / (baseline / total_before) AS lift
FROM established JOIN before USING (lang, pub_year)
WHERE occurrences * total_before >= 5 * baseline::HUGEINT * total
