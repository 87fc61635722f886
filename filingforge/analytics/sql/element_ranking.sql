-- uses: stg_financial_facts
SELECT row_number() OVER (ORDER BY numeric_value DESC NULLS LAST, doc_id)::INTEGER AS rank_no,
    doc_id, filer_code, filer_name, period_end, numeric_value AS net_sales
FROM stg_financial_facts WHERE element_id = 'jppfs_cor:NetSales' AND context_id = 'CurrentYearDuration'
QUALIFY rank_no <= 20
