SELECT ledger, item, max(recorded)::BIGINT AS recorded_rows, count(*) - count(recorded) AS stored_rows,
    CASE WHEN recorded_rows IS NULL THEN 'unrecorded' WHEN stored_rows < recorded_rows THEN 'rows_missing'
        ELSE 'rows_surplus' END AS problem
FROM (
    SELECT 'day' AS ledger, fetch_date::VARCHAR AS item, doc_count AS recorded FROM fetch_progress
    UNION ALL SELECT 'day', fetch_date::VARCHAR, NULL FROM raw_documents
    UNION ALL SELECT 'filing', doc_id, row_count FROM financial_fetch_progress
    UNION ALL SELECT 'filing', doc_id, NULL FROM raw_financial_facts
) GROUP BY ledger, item HAVING recorded_rows IS DISTINCT FROM stored_rows
