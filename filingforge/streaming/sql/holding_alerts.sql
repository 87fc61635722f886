SELECT DISTINCT doc_id, d.filer_code AS holder_code, issuer_code, c.filer_name AS issuer_name, c.sec_code, industry
FROM raw_documents d JOIN raw_companies c ON c.filer_code = d.issuer_code
WHERE doc_type_code = '350' AND withdrawal_status = '0' AND disclosure_status = '0' AND d.filer_code IS NOT NULL
    AND listing_status = '上場'
