SELECT * EXCLUDE (fetched_at) FROM raw_funds
