-- uses: metric_sources, statement_items
SELECT doc_id, metric, is_consolidated, metric_value AS summary_value, statement_value
FROM metric_sources
JOIN (FROM statement_items UNPIVOT (statement_value FOR metric IN (net_sales, total_assets, net_assets)))
    USING (doc_id, is_consolidated, metric)
WHERE year_offset = 0 AND NOT is_ifrs AND metric_value != statement_value
