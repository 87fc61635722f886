-- uses: rows_per_key
SELECT table_name, coalesce(sum(k.row_count), 0)::BIGINT AS row_count, count(key) AS key_count,
    count(*) FILTER (k.row_count > 1) AS repeated_keys, coalesce(max(k.row_count), 0) AS max_rows_per_key,
    repeated_keys = 0 AS passed
FROM unnest(['mart_documents', 'mart_companies', 'mart_funds', 'stg_financial_facts', 'mart_business_results'])
    AS published(table_name)
LEFT JOIN rows_per_key k USING (table_name) GROUP BY table_name
