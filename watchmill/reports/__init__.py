"""Dashboard and data quality reports. Each report returns a DataFrame."""
