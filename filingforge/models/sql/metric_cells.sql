-- uses: summary_facts, metric_elements
SELECT doc_id, year_offset, metric, max(numeric_value) AS metric_value, element_id, is_consolidated, is_picked,
    lead(max(numeric_value)) OVER choices AS overridden_value
FROM summary_facts JOIN metric_elements USING (element_id)
WHERE numeric_value IS NOT NULL AND (metric != 'net_assets_per_share' OR choice = 1 OR unit_id = 'JPYPerShares')
GROUP BY doc_id, year_offset, metric, element_id, choice, is_consolidated, is_picked
WINDOW choices AS (PARTITION BY doc_id, year_offset, metric, is_consolidated ORDER BY choice)
QUALIFY row_number() OVER choices = 1
