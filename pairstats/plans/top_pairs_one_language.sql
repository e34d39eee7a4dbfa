-- uses: top_pairs_full_run
SELECT * FROM top_pairs_full_run WHERE lang = 'he'
