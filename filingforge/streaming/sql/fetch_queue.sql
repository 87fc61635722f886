-- uses: unloaded_listings
SELECT doc_id, max(submit_datetime) AS last_submitted, min(fetch_date) AS waiting_since
FROM unloaded_listings WHERE doc_type_code = '120' GROUP BY doc_id
