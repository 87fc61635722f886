-- uses: documents_latest
SELECT c.doc_id, c.doc_type_code, c.submit_date, c.parent_doc_id, p.doc_id IS NOT NULL AS parent_found,
    p.doc_type_code AS parent_doc_type_code, p.submit_date AS parent_submit_date,
    (c.submit_date - p.submit_date)::INTEGER AS days_after
FROM documents_latest c LEFT JOIN documents_latest p ON p.doc_id = c.parent_doc_id
WHERE c.parent_doc_id IS NOT NULL
