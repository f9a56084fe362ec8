"""PySpark ingestion, cleaning, modelling, data quality checks and reporting for an online supermarket."""

__version__ = "0.1.0"
