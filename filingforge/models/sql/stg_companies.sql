SELECT filer_code, submitter_type, listing_status, consolidated = '有' AS is_consolidated,
    try_cast(try_cast(regexp_extract(capital, '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1)
        AS DECIMAL(38, 0)) AS BIGINT) AS capital,
    * EXCLUDE (filer_code, submitter_type, listing_status, consolidated, capital, fetched_at)
FROM raw_companies
