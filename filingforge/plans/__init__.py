"""Plan which dates and filings a run should download and load."""
