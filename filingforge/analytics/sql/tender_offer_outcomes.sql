-- uses: active_filings
WITH endings AS (
    SELECT DISTINCT ON (parent_doc_id) parent_doc_id, doc_type_code, submit_date FROM active_filings
    WHERE doc_type_code IN ('260', '270') ORDER BY submit_datetime NULLS LAST, doc_id
)
SELECT o.doc_id, o.filer_code AS bidder_code, o.subject_code AS target_code, o.submit_date AS opened_on,
    count(*) FILTER (f.doc_type_code = '250') AS correction_count,
    count(*) FILTER (f.doc_type_code = '290') AS opinion_count,
    CASE e.doc_type_code WHEN '260' THEN 'withdrawn' WHEN '270' THEN 'reported' ELSE 'open' END AS outcome,
    e.submit_date AS closed_on, (e.submit_date - o.submit_date)::INTEGER AS days_open
FROM active_filings o
LEFT JOIN active_filings f ON f.parent_doc_id = o.doc_id
LEFT JOIN endings e ON e.parent_doc_id = o.doc_id
WHERE o.doc_type_code = '240' GROUP BY ALL
