"""Market basket analytics for grocery order histories, built on PySpark."""

__version__ = "0.1.0"
