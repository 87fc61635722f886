"""Storage layer for the Parquet tables written by the jobs."""
