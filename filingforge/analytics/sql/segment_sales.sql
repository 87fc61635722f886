-- uses: stg_financial_facts, context_dims
SELECT *, if(sum(net_sales::DOUBLE) OVER basis > 0, net_sales / sum(net_sales::DOUBLE) OVER basis, NULL) AS sales_share,
    row_number() OVER (basis ORDER BY net_sales DESC, segment) AS rank_no
FROM (
    SELECT doc_id, is_consolidated, segment, filer_code, max(numeric_value) AS net_sales
    FROM stg_financial_facts JOIN context_dims USING (context_id)
    WHERE element_id = 'jppfs_cor:NetSales' AND numeric_value IS NOT NULL AND year_offset = 0 AND segment IS NOT NULL
    GROUP BY ALL
) WINDOW basis AS (PARTITION BY doc_id, is_consolidated)
