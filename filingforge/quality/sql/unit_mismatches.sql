SELECT element_id, unit_id, first(unit_id) OVER by_use AS usual_unit_id, count(*) AS fact_count,
    count(DISTINCT doc_id) AS filing_count, first(count(DISTINCT doc_id)) OVER by_use AS usual_filing_count
FROM raw_financial_facts WHERE element_id IS NOT NULL AND unit_id IS NOT NULL GROUP BY element_id, unit_id
WINDOW by_use AS (PARTITION BY element_id ORDER BY count(DISTINCT doc_id) DESC, unit_id)
QUALIFY unit_id != usual_unit_id
