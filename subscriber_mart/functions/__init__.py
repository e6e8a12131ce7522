"""Column expressions for dates, text, URIs and aggregations."""
