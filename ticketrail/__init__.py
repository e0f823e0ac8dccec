"""Change-data-capture analytics for restaurant orders, as PySpark batch and streaming jobs."""

__version__ = "0.1.0"
