-- uses: active_filings, company_reports, business_results
SELECT DISTINCT ON (h.doc_id) h.doc_id, h.filer_code AS holder_code, h.issuer_code, h.submit_datetime,
    r.doc_id AS report_doc_id, r.period_end AS report_period_end, net_sales, net_assets, roe
FROM active_filings h LEFT JOIN (
    SELECT b.*, submit_datetime FROM business_results b JOIN company_reports USING (doc_id) WHERE year_offset = 0
) r ON r.filer_code = h.issuer_code AND r.submit_datetime <= h.submit_datetime
WHERE h.doc_type_code = '350' AND h.issuer_code IS NOT NULL AND h.submit_datetime IS NOT NULL
ORDER BY r.submit_datetime DESC, r.doc_id DESC
