-- uses: summary_facts
SELECT doc_id, bool_or(is_consolidated) AS has_consolidated,
    count(*) FILTER (is_picked) AS picked_rows, count(*) FILTER (NOT is_picked) AS hidden_rows,
    count(DISTINCT year_offset) - count(DISTINCT year_offset) FILTER (is_picked) AS hidden_years
FROM summary_facts GROUP BY doc_id
