"""Load, publish, validate and analyse corporate disclosure filings with Apache Spark."""

__version__ = "0.1.0"
