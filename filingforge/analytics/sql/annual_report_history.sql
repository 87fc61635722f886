-- uses: active_filings, company_reports
SELECT doc_id, filer_code, filer_name, period_end, submit_datetime, row_number() OVER history AS report_no,
    lag(doc_id) OVER history AS previous_doc_id,
    (period_end - lag(period_end) OVER history)::INTEGER AS days_since_previous,
    (SELECT count(*) FROM active_filings c WHERE c.doc_type_code = '130' AND c.parent_doc_id = r.doc_id)
        AS correction_count
FROM company_reports r
WINDOW history AS (PARTITION BY filer_code ORDER BY period_end NULLS LAST, submit_datetime NULLS LAST, doc_id)
