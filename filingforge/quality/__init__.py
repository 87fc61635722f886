"""Data quality tests and profiling. Failures are returned as rows rather than raised as exceptions."""
