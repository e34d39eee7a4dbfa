-- uses: parse_records, kept_records, counts_job
WITH counted AS (
    SELECT r.lang, rows_read,
        (SELECT count(*) FROM parse_records p WHERE p.lang = r.lang) AS parsed,
        (SELECT count(*) FROM kept_records k WHERE k.lang = r.lang) AS rows_kept,
        (SELECT count(*) FROM counts_job c WHERE c.lang = r.lang) AS keys_out,
        (SELECT count(*) FROM counts_job c WHERE c.lang = r.lang AND tag = 'N') AS n_groups,
        (SELECT count(*) FROM counts_job c WHERE c.lang = r.lang AND tag = 'C12') AS pairs_with_n
    FROM (SELECT lang, count(*) AS rows_read FROM ngram_records GROUP BY lang) r
    WHERE r.lang IN ('he', 'en')
)
SELECT lang, rows_read, rows_read - parsed AS rows_unparsed, parsed - rows_kept AS rows_stopword,
    rows_kept, 4 * rows_kept AS rows_emitted, keys_out, n_groups, pairs_with_n,
    0::BIGINT AS pairs_missing_n
FROM counted
