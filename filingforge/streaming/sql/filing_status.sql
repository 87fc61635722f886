-- uses: documents_latest, active_filings
SELECT doc_id, filer_code, doc_type_code, submit_datetime, listing_count, first_listed, last_listed,
    CASE WHEN withdrawn THEN 'withdrawn' WHEN doc_id IN (SELECT doc_id FROM active_filings) THEN 'active'
        ELSE 'other' END AS status
FROM documents_latest JOIN (
    SELECT doc_id, count(*) AS listing_count, min(fetch_date) AS first_listed, max(fetch_date) AS last_listed,
        bool_or(withdrawal_status != '0') AS withdrawn
    FROM raw_documents GROUP BY doc_id
) USING (doc_id)
