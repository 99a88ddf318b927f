"""Data quality checks, issue logging and reporting for source data."""
