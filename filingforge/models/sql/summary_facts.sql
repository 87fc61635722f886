-- uses: numeric_facts
SELECT *, is_consolidated OR NOT bool_or(is_consolidated) OVER (PARTITION BY doc_id) AS is_picked
FROM (
    SELECT doc_id, element_id, context_id, unit_id, numeric_value,
        -coalesce(try_cast(regexp_extract(context_id, '^Prior(\d)', 1) AS INTEGER), 0) AS year_offset,
        NOT contains(context_id, 'NonConsolidatedMember') AS is_consolidated
    FROM numeric_facts
    WHERE starts_with(element_id, 'jpcrp_cor:') AND ends_with(element_id, 'SummaryOfBusinessResults')
        AND regexp_matches(context_id, '^(Current|Prior[1-4])Year')
)
