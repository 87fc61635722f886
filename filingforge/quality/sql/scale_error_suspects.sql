-- uses: metric_sources
SELECT *, metric_value::DOUBLE / typical_value::DOUBLE AS ratio FROM (
    SELECT doc_id, year_offset, metric, metric_value, quantile_disc(metric_value, 0.5) OVER years AS typical_value
    FROM metric_sources WHERE metric IN ('net_sales', 'total_assets', 'net_assets') AND metric_value > 0
    WINDOW years AS (PARTITION BY doc_id, metric) QUALIFY count(*) OVER years >= 3
) WHERE metric_value >= try(typical_value * 100) OR try(metric_value * 100) <= typical_value
