-- uses: active_filings
SELECT year(submit_date)::INTEGER AS submit_year, month(submit_date)::INTEGER AS submit_month, doc_type_code,
    doc_type_name, count(*) AS filing_count, count(DISTINCT filer_code) AS filer_count,
    first(submit_date ORDER BY on_day DESC, submit_date) AS peak_date,
    first(submit_hour ORDER BY in_hour DESC, submit_hour)::INTEGER AS peak_hour
FROM (
    SELECT *, hour(submit_datetime) AS submit_hour, count(*) OVER (PARTITION BY doc_type_code, submit_date) AS on_day,
        count(*) OVER (PARTITION BY doc_type_code, date_trunc('month', submit_date), submit_hour) AS in_hour
    FROM active_filings WHERE submit_datetime IS NOT NULL
) GROUP BY ALL
