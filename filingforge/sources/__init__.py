"""Readers for stored tables and for the files downloaded from the disclosure service."""
