-- uses: business_results
SELECT row_number() OVER (ORDER BY filer_name NULLS LAST, fiscal_year NULLS LAST, doc_id, year_offset) AS line_no,
    sec_code, filer_name, fiscal_year, net_sales, doc_id, year_offset
FROM business_results WHERE sec_code IN ('A0010', 'A0020')
