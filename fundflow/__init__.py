"""Build a data warehouse of fund trades from saved web pages and generate reports from it."""

__version__ = "0.1.0"
