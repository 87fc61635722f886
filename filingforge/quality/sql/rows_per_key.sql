-- uses: business_results
SELECT table_name, key::VARCHAR AS key, count(*) AS row_count FROM (
    SELECT 'mart_documents' AS table_name, json_object('doc_id', doc_id) AS key FROM raw_documents
    UNION ALL SELECT 'mart_companies', json_object('filer_code', filer_code) FROM raw_companies
    UNION ALL SELECT 'mart_funds', json_object('fund_code', fund_code) FROM raw_funds
    UNION ALL SELECT 'stg_financial_facts', to_json(struct_pack(doc_id, element_id, context_id))
        FROM raw_financial_facts
    UNION ALL SELECT 'mart_business_results', to_json(struct_pack(doc_id, year_offset)) FROM business_results
) GROUP BY ALL
