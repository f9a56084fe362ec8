"""Data quality: row-level violations, check suites, threshold scans, feed monitoring and duplicate detection."""
