-- uses: company_reports
SELECT doc_id, filer_code, period_end, previous_doc_id, len(list_intersect(sentences, earlier)) AS kept_count,
    len(sentences) - kept_count AS added_count, len(earlier) - kept_count AS removed_count
FROM (
    SELECT *, lag(doc_id) OVER history AS previous_doc_id, lag(sentences) OVER history AS earlier
    FROM company_reports JOIN (
        SELECT doc_id, list(DISTINCT sentence) AS sentences FROM (
            SELECT doc_id, unnest(split(regexp_replace(value, '[ \t\r\n\x{3000}]', '', 'g'), '。')) AS sentence
            FROM raw_financial_facts WHERE element_id = 'jpcrp_cor:BusinessRisksTextBlock'
        ) WHERE sentence != '' GROUP BY doc_id
    ) USING (doc_id)
    WHERE period_end IS NOT NULL
    WINDOW history AS (PARTITION BY filer_code ORDER BY period_end, doc_id)
) WHERE previous_doc_id IS NOT NULL
