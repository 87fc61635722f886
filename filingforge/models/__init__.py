"""Transformations that build the staging and published tables from the raw tables."""
