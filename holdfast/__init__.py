"""Customer churn analytics for a retail bank, as PySpark jobs."""

__version__ = "0.1.0"
