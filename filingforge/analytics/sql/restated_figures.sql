-- uses: metric_sources, company_reports
SELECT filer_code, year(period_end) + year_offset AS fiscal_year, metric,
    first(doc_id ORDER BY report_no) AS first_doc_id, first(metric_value ORDER BY report_no) AS first_reported,
    last(doc_id ORDER BY report_no) AS last_doc_id, last(metric_value ORDER BY report_no) AS last_reported,
    count(*) AS report_count
FROM metric_sources JOIN (
    SELECT *, row_number() OVER (ORDER BY period_end, submit_datetime NULLS FIRST, doc_id) AS report_no
    FROM company_reports WHERE period_end IS NOT NULL
) USING (doc_id)
GROUP BY ALL HAVING first_reported != last_reported
