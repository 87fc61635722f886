-- uses: rows_per_key
SELECT * FROM rows_per_key WHERE row_count > 1
