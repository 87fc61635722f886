-- uses: numeric_facts, documents_latest
SELECT doc_id, filer_code, sec_code, corporate_number, filer_name, doc_type_code, period_end, submit_date,
    doc_description, numeric_facts.* EXCLUDE (doc_id, csv_type, row_seq, fetched_at), csv_type, row_seq
FROM numeric_facts LEFT JOIN documents_latest USING (doc_id)
