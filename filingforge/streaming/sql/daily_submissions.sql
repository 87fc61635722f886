-- uses: typed_listings
SELECT submit_date, doc_type_code, count(*) AS filing_count, count(*) FILTER (first_listed > submit_date) AS late_count
FROM (
    SELECT submit_date, doc_type_code, doc_id, min(fetch_date) AS first_listed FROM typed_listings
    WHERE withdrawal_status = '0' AND disclosure_status = '0' AND submit_date IS NOT NULL GROUP BY ALL
) GROUP BY ALL
