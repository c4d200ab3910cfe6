"""Trip ingestion, demand analytics and forecasting for cycle-hire schemes, built on PySpark."""

__version__ = "0.1.0"
