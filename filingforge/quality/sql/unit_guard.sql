-- uses: summary_facts
SELECT doc_id, year_offset, is_consolidated, 'net_assets_per_share' AS metric, unit_id,
    max(numeric_value) AS refused_value
FROM summary_facts
WHERE element_id = 'jpcrp_cor:EquityToAssetRatioIFRSSummaryOfBusinessResults'
    AND unit_id IS DISTINCT FROM 'JPYPerShares' AND numeric_value IS NOT NULL
GROUP BY ALL
