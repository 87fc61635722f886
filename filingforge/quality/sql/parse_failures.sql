-- uses: parse_outcomes, unparsed_values
SELECT c.table_name, column_name, count(raw_text) AS filled_count, count(*) FILTER (failed) AS failed_count,
    count(DISTINCT raw_text) FILTER (failed) AS distinct_failures,
    (SELECT first(raw_text ORDER BY row_count DESC, raw_text) FROM unparsed_values u
        WHERE u.column_name = c.column_name) AS top_failure
FROM (VALUES
    ('raw_documents', 'seq_number'), ('raw_documents', 'period_start'), ('raw_documents', 'period_end'),
    ('raw_documents', 'submit_datetime'), ('raw_documents', 'ope_datetime'), ('raw_companies', 'capital'),
    ('raw_financial_facts', 'value')) AS c(table_name, column_name)
LEFT JOIN parse_outcomes USING (column_name) GROUP BY c.table_name, c.column_name
