"""Data quality checks on service responses and loaded tickets."""
