"""Credit-risk analytics for construction lending, built on PySpark."""

__version__ = "0.1.0"
