"""DataFrame transformations for booking, competitor and data quality reports."""
