-- uses: typed_listings
SELECT DISTINCT ON (doc_id) * FROM typed_listings
ORDER BY submit_datetime DESC NULLS LAST, fetch_date DESC, COLUMNS(* EXCLUDE (doc_id)) DESC NULLS LAST
