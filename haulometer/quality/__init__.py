"""Data quality checks for inputs and published metrics. Each check returns its findings as a DataFrame."""
