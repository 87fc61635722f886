-- uses: unloaded_listings
SELECT doc_id, max(submit_datetime) AS last_submitted,
    row_number() OVER (ORDER BY last_submitted DESC NULLS LAST, doc_id) AS queue_position,
    (queue_position - 1) // 1000 + 1 AS run_no, ((queue_position - 1) % 1000 // 50 + 1)::INTEGER AS batch_no
FROM unloaded_listings WHERE doc_type_code IN ('120', '130', '140', '160') GROUP BY doc_id
