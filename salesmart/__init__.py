"""Spark jobs for sales analytics on a star schema, from raw data ingestion to reporting."""

__version__ = "0.2.0"
