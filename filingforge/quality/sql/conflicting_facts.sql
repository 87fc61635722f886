-- uses: numeric_facts
SELECT doc_id, element_id, context_id, unit_id, count(*) AS fact_count, count(DISTINCT numeric_value) AS value_count,
    min(numeric_value) AS min_value, max(numeric_value) AS max_value
FROM numeric_facts WHERE element_id IS NOT NULL AND context_id IS NOT NULL AND numeric_value IS NOT NULL
GROUP BY ALL HAVING value_count > 1
