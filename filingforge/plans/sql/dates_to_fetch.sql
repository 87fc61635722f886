-- uses: date_backfill_runs
SELECT fetch_date, 'backlog' AS reason FROM date_backfill_runs WHERE queue_position <= 993
UNION ALL
SELECT DATE '2025-06-30' - back::INTEGER, 'recent' FROM range(7) AS days(back)
