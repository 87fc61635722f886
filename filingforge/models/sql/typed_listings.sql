WITH matched AS (
    SELECT *,
        regexp_extract(seq_number, '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1) AS seq_text,
        list_transform([period_start, period_end], lambda text: regexp_extract(text,
            '^[\s\v]*(\d{4}-\d\d?-\d\d?|\d{4}/\d\d?/\d\d?)([ T]([01]?\d|2[0-3]):[0-5]?\d(:[0-5]?\d(\.\d+)?)?)?[\s\v]*$',
            1)) AS day_texts,
        list_transform([submit_datetime, ope_datetime], lambda text: regexp_extract(text,
            '^[\s\v]*(\d{4}-\d\d?-\d\d? +([01]?\d|2[0-3]):\d\d?)[\s\v]*$', 1)) AS minute_texts
    FROM raw_documents
)
SELECT doc_id, try_cast(try_cast(seq_text AS DECIMAL(38, 0)) AS INTEGER) AS seq_number, filer_code, sec_code,
    jcn AS corporate_number, filer_name, fund_code, ordinance_code, form_code, doc_type_code, doc_type_name,
    try_cast(day_texts[1] AS DATE) AS period_start, try_cast(day_texts[2] AS DATE) AS period_end,
    try_strptime(minute_texts[1], '%Y-%m-%d %H:%M') AS submit_datetime,
    try_strptime(minute_texts[1], '%Y-%m-%d %H:%M')::DATE AS submit_date,
    doc_description, issuer_code, subject_code, subsidiary_code, current_report_reason, parent_doc_id,
    try_strptime(minute_texts[2], '%Y-%m-%d %H:%M') AS ope_datetime,
    withdrawal_status, withdrawal_status != '0' AS is_withdrawn, doc_info_edit_status, disclosure_status,
    xbrl_flag = '1' AS has_xbrl, pdf_flag = '1' AS has_pdf, attach_doc_flag = '1' AS has_attach_doc,
    english_doc_flag = '1' AS has_english_doc, csv_flag = '1' AS has_csv, legal_status, fetch_date
FROM matched LEFT JOIN doc_types USING (doc_type_code)
