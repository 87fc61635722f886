-- uses: parse_outcomes
SELECT parser, raw_text, count(*) AS cell_count, number_value, date_value, time_value FROM parse_outcomes GROUP BY ALL
