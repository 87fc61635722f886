-- uses: summary_facts, metric_elements, business_results
SELECT element_id, count(*) AS fact_count, count(numeric_value) AS numeric_count,
    count(DISTINCT doc_id) AS filing_count,
    count(DISTINCT (doc_id, year_offset)) FILTER (net_sales IS NULL) AS years_without_sales
FROM summary_facts JOIN business_results USING (doc_id, year_offset) ANTI JOIN metric_elements USING (element_id)
WHERE is_picked GROUP BY element_id
