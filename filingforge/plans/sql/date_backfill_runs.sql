SELECT fetch_date, row_number() OVER (ORDER BY fetch_date DESC) AS queue_position,
    (queue_position - 1) // 993 + 1 AS run_no
FROM (SELECT unnest(generate_series(DATE '2016-01-01', DATE '2025-06-23', INTERVAL 1 DAY))::DATE AS fetch_date)
ANTI JOIN fetch_progress USING (fetch_date)
