-- uses: documents_latest
SELECT year(submit_date)::INTEGER AS submit_year, count(*) AS eligible_count,
    count(*) FILTER (status = 'done') AS done_count, count(*) FILTER (status = 'empty') AS empty_count,
    count(*) - count(status) AS pending_count, done_count / eligible_count AS done_share
FROM documents_latest LEFT JOIN financial_fetch_progress USING (doc_id)
WHERE doc_id IN (
    SELECT doc_id FROM raw_documents WHERE doc_type_code = '120' AND csv_flag = '1' AND withdrawal_status = '0')
GROUP BY submit_year
