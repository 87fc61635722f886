SELECT * FROM raw_documents ANTI JOIN financial_fetch_progress USING (doc_id)
WHERE csv_flag = '1' AND withdrawal_status = '0'
