SELECT *, try_cast(regexp_extract(value, '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1)
    AS DECIMAL(38, 4)) AS numeric_value
FROM raw_financial_facts
