SELECT 'raw_documents' AS table_name, count(*) AS row_count, count(DISTINCT doc_id) AS key_count FROM raw_documents
UNION ALL SELECT 'raw_companies', count(*), count(DISTINCT filer_code) FROM raw_companies
UNION ALL SELECT 'raw_funds', count(*), count(DISTINCT fund_code) FROM raw_funds
UNION ALL SELECT 'raw_financial_facts', count(*), count(DISTINCT doc_id) FROM raw_financial_facts
UNION ALL SELECT 'fetch_progress', count(*), count(DISTINCT fetch_date) FROM fetch_progress
UNION ALL SELECT 'financial_fetch_progress', count(*), count(DISTINCT doc_id) FROM financial_fetch_progress
