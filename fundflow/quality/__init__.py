"""Data quality checks for the crawl and the warehouse, implemented as DataFrame transformations."""
