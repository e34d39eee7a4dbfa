-- uses: valid_rows
SELECT * FROM valid_rows WHERE NOT w1_listed AND NOT w2_listed
