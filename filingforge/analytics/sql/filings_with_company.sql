-- uses: stg_companies
SELECT doc_id, filer_code, raw_documents.filer_name, industry, listing_status, capital
FROM raw_documents JOIN stg_companies USING (filer_code)
