-- uses: numeric_facts, active_filings
SELECT doc_id, filer_code, fund_code, doc_type_name, period_start, period_end, submit_datetime,
    element_id, context_id, unit_id, numeric_value, csv_type, row_seq
FROM numeric_facts JOIN active_filings USING (doc_id)
