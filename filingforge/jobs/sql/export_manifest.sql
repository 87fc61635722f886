-- uses: stg_financial_facts
SELECT year(period_end)::INTEGER AS period_year, count(*) AS row_count, count(DISTINCT doc_id) AS filing_count,
    count(numeric_value) AS numeric_count, coalesce(sum(length(value)), 0)::BIGINT AS value_chars
FROM stg_financial_facts GROUP BY ALL
