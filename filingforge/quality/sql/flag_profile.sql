-- uses: typed_listings
SELECT doc_type_code, flag, count(*) FILTER (is_set) AS true_count, count(*) FILTER (NOT is_set) AS false_count,
    count(*) - count(is_set) AS null_count
FROM typed_listings
UNPIVOT INCLUDE NULLS (is_set FOR flag IN (is_withdrawn, has_xbrl, has_pdf, has_attach_doc, has_english_doc, has_csv))
GROUP BY ALL
