-- uses: active_filings, amendment_chain_roots, metric_sources
WITH corrected AS (
    SELECT DISTINCT ON (root_doc_id, year_offset, metric)
        root_doc_id AS report_id, year_offset, metric, metric_value AS corrected_value, doc_id AS correction_id
    FROM active_filings JOIN amendment_chain_roots USING (doc_id) JOIN metric_sources USING (doc_id)
    WHERE doc_type_code = '130' ORDER BY submit_datetime DESC NULLS LAST, doc_id DESC
)
SELECT report_id AS doc_id, year_offset, metric, metric_value AS original_value,
    coalesce(corrected_value, metric_value) AS current_value, coalesce(correction_id, report_id) AS source_doc_id,
    current_value IS DISTINCT FROM original_value AS is_changed
FROM (SELECT * RENAME (doc_id AS report_id) FROM metric_sources)
FULL JOIN corrected USING (report_id, year_offset, metric)
WHERE report_id IN (SELECT doc_id FROM active_filings WHERE doc_type_code = '120')
