-- uses: parse_outcomes
SELECT table_name, column_name, raw_text, count(*) AS row_count FROM parse_outcomes WHERE failed GROUP BY ALL
