SELECT reference, missing_code, count(*) AS row_count FROM (
    SELECT 'raw_documents.' || name AS reference, code AS missing_code FROM raw_documents
    UNPIVOT (code FOR name IN (filer_code, issuer_code, subject_code))
    WHERE code NOT IN (SELECT filer_code FROM raw_companies)
    UNION ALL SELECT 'raw_funds.filer_code', filer_code FROM raw_funds ANTI JOIN raw_companies USING (filer_code)
    UNION ALL SELECT 'raw_documents.fund_code', fund_code FROM raw_documents ANTI JOIN raw_funds USING (fund_code)
    UNION ALL SELECT 'raw_documents.doc_type_code', doc_type_code
        FROM raw_documents ANTI JOIN doc_types USING (doc_type_code)
    UNION ALL SELECT 'raw_documents.parent_doc_id', parent_doc_id
        FROM raw_documents WHERE parent_doc_id NOT IN (SELECT doc_id FROM raw_documents)
    UNION ALL SELECT 'raw_financial_facts.doc_id', doc_id
        FROM raw_financial_facts ANTI JOIN raw_documents USING (doc_id)
) WHERE missing_code IS NOT NULL GROUP BY ALL
