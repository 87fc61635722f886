SELECT corporate_number, filer_code, bool_or(doc_id IS NULL) AS in_master, count(DISTINCT doc_id) AS filing_count,
    count(*) OVER (PARTITION BY corporate_number) + count(*) OVER (PARTITION BY filer_code) > 2 AS is_ambiguous
FROM (
    SELECT jcn AS corporate_number, filer_code, doc_id FROM raw_documents
    UNION ALL SELECT corporate_number, filer_code, NULL FROM raw_companies
) WHERE regexp_full_match(corporate_number, '[0-9]{13}') AND filer_code IS NOT NULL
GROUP BY corporate_number, filer_code
