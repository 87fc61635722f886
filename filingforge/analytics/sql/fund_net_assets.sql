-- uses: active_filings, statement_items
SELECT manager_code, period_year, count(*) AS fund_count, sum(net_assets::DOUBLE) AS total_net_assets,
    first(fund_code ORDER BY net_assets DESC, fund_code) AS largest_fund_code
FROM (
    SELECT DISTINCT ON (fund_code, period_year)
        fund_code, year(period_end)::INTEGER AS period_year, raw_funds.filer_code AS manager_code, net_assets
    FROM active_filings JOIN raw_funds USING (fund_code) JOIN statement_items USING (doc_id)
    WHERE doc_type_code = '120' AND period_end IS NOT NULL AND NOT is_consolidated AND net_assets IS NOT NULL
    ORDER BY period_end DESC, submit_datetime DESC NULLS LAST, doc_id DESC
) GROUP BY ALL
