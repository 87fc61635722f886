-- uses: business_results
SELECT doc_id, filer_code, filer_name, period_end, year_offset, equity_to_asset_ratio
FROM business_results WHERE equity_to_asset_ratio > 1
