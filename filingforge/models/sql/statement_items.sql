-- uses: numeric_facts
SELECT *, if(total_assets IS NULL OR liabilities IS NULL OR net_assets IS NULL, NULL,
    coalesce(total_assets = try(liabilities + net_assets), false)) AS is_balanced
FROM (
    SELECT doc_id, NOT contains(context_id, '_') AS is_consolidated, element_id[11:] AS line, numeric_value
    FROM numeric_facts
    WHERE starts_with(element_id, 'jppfs_cor:')
        AND regexp_full_match(context_id, 'CurrentYear(Duration|Instant)(_NonConsolidatedMember)?')
) PIVOT (max(numeric_value) FOR line IN (
    'NetSales' AS net_sales, 'CostOfSales' AS cost_of_sales, 'GrossProfit' AS gross_profit,
    'OperatingIncome' AS operating_income, 'ProfitLoss' AS profit, 'Assets' AS total_assets,
    'Liabilities' AS liabilities, 'NetAssets' AS net_assets))
