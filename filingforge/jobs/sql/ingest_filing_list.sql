-- uses: chosen_pages
SELECT entry->>'docID' AS doc_id, entry->>'seqNumber' AS seq_number, entry->>'filerCode' AS filer_code,
    entry->>'secCode' AS sec_code, entry->>'JCN' AS jcn, entry->>'filerName' AS filer_name,
    entry->>'fundCode' AS fund_code, entry->>'ordinanceCode' AS ordinance_code, entry->>'formCode' AS form_code,
    entry->>'docTypeCode' AS doc_type_code, entry->>'periodStart' AS period_start,
    entry->>'periodEnd' AS period_end, entry->>'submitDateTime' AS submit_datetime,
    entry->>'docDescription' AS doc_description, entry->>'issuerCode' AS issuer_code,
    entry->>'subjectCode' AS subject_code, entry->>'subsidiaryCode' AS subsidiary_code,
    entry->>'currentReportReason' AS current_report_reason, entry->>'parentDocID' AS parent_doc_id,
    entry->>'opeDateTime' AS ope_datetime, entry->>'withdrawalStatus' AS withdrawal_status,
    entry->>'docInfoEditStatus' AS doc_info_edit_status, entry->>'disclosureStatus' AS disclosure_status,
    entry->>'xbrlFlag' AS xbrl_flag, entry->>'pdfFlag' AS pdf_flag, entry->>'attachDocFlag' AS attach_doc_flag,
    entry->>'englishDocFlag' AS english_doc_flag, entry->>'csvFlag' AS csv_flag,
    entry->>'legalStatus' AS legal_status, fetch_date
FROM chosen_pages, unnest(entries) AS listed(entry)
