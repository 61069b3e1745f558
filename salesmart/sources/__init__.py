"""Data sources and sinks: CSV, Parquet, the warehouse and databases."""
