-- uses: metric_sources
SELECT metric, count(*) AS figure_count, count(*) FILTER (is_ifrs) AS ifrs_count,
    count(overridden_value) AS both_count, count(*) FILTER (overridden_value != metric_value) AS differing_count
FROM metric_sources GROUP BY metric
