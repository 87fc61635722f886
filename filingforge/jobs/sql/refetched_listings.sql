-- uses: replace_by_date
SELECT * FROM replace_by_date WHERE fetch_date BETWEEN DATE '2025-06-24' AND DATE '2025-06-30'
