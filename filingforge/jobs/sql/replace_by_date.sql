-- uses: chosen_pages, ingest_filing_list
SELECT * FROM raw_documents ANTI JOIN chosen_pages USING (fetch_date)
UNION ALL
SELECT * FROM ingest_filing_list
