-- uses: documents_latest
SELECT * EXCLUDE (fetch_date) FROM documents_latest
WHERE withdrawal_status = '0' AND disclosure_status = '0'
    AND doc_id NOT IN (SELECT doc_id FROM raw_documents WHERE withdrawal_status != '0')
