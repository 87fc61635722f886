-- uses: chosen_pages
SELECT * FROM fetch_progress ANTI JOIN chosen_pages USING (fetch_date)
UNION ALL
SELECT fetch_date, fetched_at, sum(len(entries))::INTEGER FROM chosen_pages GROUP BY ALL
