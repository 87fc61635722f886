"""Disclosure service codes used by the jobs."""

# Filing types (doc_type_code).
ANNUAL_REPORT = "120"
ANNUAL_REPORT_CORRECTION = "130"
EXTRAORDINARY_REPORT = "180"
TENDER_OFFER = "240"
TENDER_OFFER_CORRECTION = "250"
TENDER_OFFER_WITHDRAWAL = "260"
TENDER_OFFER_RESULT = "270"
TENDER_OFFER_OPINION = "290"
LARGE_HOLDING_REPORT = "350"

# Values of a listing's withdrawal_status, disclosure_status and file flags.
NOT_WITHDRAWN = "0"
DISCLOSED = "0"
FILE_EXISTS = "1"

# Values of the filer master's listing_status and consolidated columns.
LISTED = "上場"
HAS_CONSOLIDATED_STATEMENTS = "有"
