-- uses: grain_violations, ratio_violations, fanout_check
SELECT table_name, 'grain' AS test_name, key, row_count::DOUBLE AS found FROM grain_violations
UNION ALL
SELECT 'mart_business_results', 'ratio', json_object('doc_id', doc_id, 'year_offset', year_offset)::VARCHAR,
    equity_to_asset_ratio::DOUBLE
FROM ratio_violations
UNION ALL
SELECT 'stg_financial_facts', 'fanout', json_object('doc_id', doc_id)::VARCHAR, staged_rows / raw_rows
FROM fanout_check WHERE staged_rows != raw_rows AND doc_id IS NOT NULL
