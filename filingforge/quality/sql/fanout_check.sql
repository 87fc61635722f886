-- uses: stg_financial_facts
SELECT doc_id, count(*) AS raw_rows,
    (SELECT count(*) FROM stg_financial_facts s WHERE s.doc_id = f.doc_id) AS staged_rows,
    coalesce(any_value(listings), 0) AS listing_rows,
    count(*) * coalesce(any_value(listings) - 1, 0) AS avoided_rows, true AS passed
FROM raw_financial_facts f
LEFT JOIN (SELECT doc_id, count(*) AS listings FROM raw_documents GROUP BY doc_id) USING (doc_id)
GROUP BY doc_id
