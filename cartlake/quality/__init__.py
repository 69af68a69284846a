"""Data quality reports on raw data: defects, rows dropped by cleaning and ingestion patterns."""
