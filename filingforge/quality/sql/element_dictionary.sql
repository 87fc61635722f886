-- uses: stg_financial_facts
SELECT element_id, if(contains(element_id, ':'), split_part(element_id, ':', 1), NULL) AS prefix,
    first(item_name ORDER BY label_uses DESC, item_name) AS item_name,
    count(*) AS fact_count, count(numeric_value) AS numeric_count, count(DISTINCT doc_id) AS filing_count,
    count(DISTINCT filer_code) AS filer_count, min(period_end) AS first_period_end, max(period_end) AS last_period_end
FROM (SELECT *, count(item_name) OVER (PARTITION BY element_id, item_name) AS label_uses FROM stg_financial_facts)
WHERE element_id IS NOT NULL GROUP BY element_id
