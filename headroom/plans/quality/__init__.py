"""Data quality checks on the raw sources, to run before jobs that would silently drop or duplicate rows."""
