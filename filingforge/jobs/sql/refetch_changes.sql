-- uses: chosen_pages, ingest_filing_list
WITH stored AS (
    SELECT * EXCLUDE (seq_number) FROM raw_documents SEMI JOIN chosen_pages USING (fetch_date)
), fetched AS (
    SELECT * EXCLUDE (seq_number) FROM ingest_filing_list SEMI JOIN raw_documents USING (fetch_date)
), differing AS (
    SELECT DISTINCT fetch_date, doc_id
    FROM ((FROM stored EXCEPT FROM fetched) UNION (FROM fetched EXCEPT FROM stored)) WHERE doc_id IS NOT NULL
)
SELECT fetch_date, doc_id,
    CASE WHEN old_notices IS NULL THEN 'added' WHEN new_notices IS NULL THEN 'removed'
        WHEN old_notices = 0 AND new_notices > 0 THEN 'withdrawn' ELSE 'edited' END AS change_type
FROM differing
LEFT JOIN (SELECT fetch_date, doc_id, count(nullif(withdrawal_status, '0')) AS old_notices FROM stored GROUP BY ALL)
    USING (fetch_date, doc_id)
LEFT JOIN (SELECT fetch_date, doc_id, count(nullif(withdrawal_status, '0')) AS new_notices FROM fetched GROUP BY ALL)
    USING (fetch_date, doc_id)
