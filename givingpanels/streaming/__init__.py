"""Structured Streaming jobs over itemized gift filings."""
