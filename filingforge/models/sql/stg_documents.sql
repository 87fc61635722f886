-- uses: typed_listings
SELECT * EXCLUDE (fetch_date) FROM typed_listings
