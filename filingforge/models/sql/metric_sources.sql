-- uses: metric_cells
SELECT doc_id, year_offset, metric, metric_value, element_id, contains(element_id, 'IFRS') AS is_ifrs,
    is_consolidated, overridden_value
FROM metric_cells WHERE is_picked
