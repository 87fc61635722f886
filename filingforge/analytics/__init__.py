"""Reports on filings, filers, statements and ownership."""
