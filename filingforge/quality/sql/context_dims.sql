SELECT context_id,
    CASE WHEN starts_with(context_id, 'CurrentYear') THEN 0
        ELSE -try_cast(regexp_extract(context_id, '^Prior([1-4])Year', 1) AS INTEGER) END AS year_offset,
    NOT contains(context_id, 'NonConsolidatedMember') AS is_consolidated,
    nullif(regexp_extract(split_part(context_id, '_', 1), '(Duration|Instant)$'), '') AS period_kind,
    nullif(array_to_string(
        list_filter(split(context_id, '_')[2:], lambda piece: piece != 'NonConsolidatedMember'), '_'), '') AS segment,
    count(*) AS fact_count, count(DISTINCT doc_id) AS filing_count
FROM raw_financial_facts WHERE context_id IS NOT NULL GROUP BY context_id
