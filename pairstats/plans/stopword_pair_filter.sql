-- uses: kept_rows
SELECT row_id, lang, decade, w1, w2, pub_year, occurrences FROM kept_rows
