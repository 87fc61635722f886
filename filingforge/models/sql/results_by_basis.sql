-- uses: metric_cells
SELECT doc_id, year_offset, metric, max(metric_value) FILTER (is_consolidated) AS consolidated_value,
    max(metric_value) FILTER (NOT is_consolidated) AS individual_value
FROM metric_cells GROUP BY ALL
