"""Skew-resistant joins, scans and statistics that Spark does not provide."""
