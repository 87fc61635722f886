WITH cells AS (
    SELECT 'raw_documents' AS table_name, column_name, raw_text FROM raw_documents
    UNPIVOT (raw_text FOR column_name IN (seq_number, period_start, period_end, submit_datetime, ope_datetime))
    UNION ALL SELECT 'raw_companies', 'capital', capital FROM raw_companies
    UNION ALL SELECT 'raw_financial_facts', 'value', value FROM raw_financial_facts WHERE unit_id IS NOT NULL
), trimmed AS (
    SELECT *, regexp_replace(raw_text, '^[\s\v]+|[\s\v]+$', '', 'g') AS text,
        if(regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), text, NULL) AS number
    FROM cells WHERE raw_text IS NOT NULL
)
SELECT table_name, column_name, raw_text,
    CASE WHEN column_name = 'value' THEN 'decimal' WHEN column_name = 'capital' THEN 'bigint'
        WHEN column_name = 'seq_number' THEN 'integer' WHEN column_name LIKE 'period%' THEN 'date' ELSE 'timestamp'
    END AS parser,
    CASE parser
        WHEN 'decimal' THEN try_cast(number AS DECIMAL(38, 4))
        WHEN 'bigint' THEN try_cast(try_cast(number AS DECIMAL(38, 0)) AS BIGINT)
        WHEN 'integer' THEN try_cast(try_cast(number AS DECIMAL(38, 0)) AS INTEGER)
    END AS number_value,
    if(parser = 'date', try_cast(regexp_extract(text,
        '^(\d{4}-\d\d?-\d\d?|\d{4}/\d\d?/\d\d?)([ T]([01]?\d|2[0-3]):[0-5]?\d(:[0-5]?\d(\.\d+)?)?)?$',
        1) AS DATE), NULL) AS date_value,
    if(parser = 'timestamp', try_strptime(regexp_extract(text,
        '^\d{4}-\d\d?-\d\d? +([01]?\d|2[0-3]):\d\d?$'), '%Y-%m-%d %H:%M'), NULL) AS time_value,
    number_value IS NULL AND date_value IS NULL AND time_value IS NULL AS failed
FROM trimmed
