-- uses: read_tagged_counts, join_first_word_job, join1_rows, join2_rows, score_rows
WITH origins AS (
    SELECT run_id, arg_max(stage, place) AS resumed_from
    FROM (
        SELECT run_id, 'counts' AS stage, 1 AS place FROM count_lines
        UNION SELECT run_id, 'join1', 2 FROM join1_lines
        UNION SELECT run_id, 'join2', 3 FROM join2_lines
        UNION SELECT run_id, 'scores', 4 FROM score_lines
    )
    GROUP BY run_id
), first_joined AS MATERIALIZED (
    SELECT * FROM join_first_word_job JOIN origins USING (run_id) WHERE resumed_from = 'counts'
    UNION ALL BY NAME
    SELECT * FROM join1_rows JOIN origins USING (run_id) WHERE resumed_from = 'join1'
), second_joined AS MATERIALIZED (
    SELECT p.*, t.count AS c2
    FROM first_joined p
    JOIN (SELECT *, p1 AS w2 FROM read_tagged_counts) t USING (run_id, lang, decade, w2)
    WHERE t.tag = 'C2' AND t.count >= 0
    UNION ALL BY NAME
    SELECT * FROM join2_rows JOIN origins USING (run_id) WHERE resumed_from = 'join2'
), scored AS (
    SELECT p.*, {{log_likelihood}} AS llr
    FROM second_joined p
    JOIN (SELECT *, count AS n FROM read_tagged_counts) t USING (run_id, lang, decade)
    WHERE t.tag = 'N' AND n > 0
    UNION ALL BY NAME
    SELECT * FROM score_rows JOIN origins USING (run_id) WHERE resumed_from = 'scores'
)
SELECT run_id, resumed_from, lang, decade,
    row_number() OVER (
        PARTITION BY run_id, lang, decade ORDER BY round(llr, 6) DESC, w1, w2)::INT AS rank,
    w1, w2, llr
FROM scored
QUALIFY rank <= 100
