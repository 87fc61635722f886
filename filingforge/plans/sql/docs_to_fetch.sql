-- uses: unloaded_listings
SELECT doc_id, max(submit_datetime) AS last_submitted,
    row_number() OVER (ORDER BY last_submitted DESC NULLS LAST, doc_id) AS queue_position
FROM unloaded_listings WHERE doc_type_code = '120' GROUP BY doc_id QUALIFY queue_position <= 1000
