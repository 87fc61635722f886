-- uses: active_filings
SELECT year(submit_date)::INTEGER AS submit_year, trim(piece, ' ') AS reason,
    count(DISTINCT doc_id) AS filing_count, count(DISTINCT filer_code) AS filer_count
FROM active_filings, unnest(split(current_report_reason, ',')) AS pieces(piece)
WHERE doc_type_code = '180' AND reason != '' GROUP BY ALL
