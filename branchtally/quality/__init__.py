"""Data quality: test suites, table contracts, audits and load monitoring."""
