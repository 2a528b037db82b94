"""PySpark jobs that enrich, protect and deliver event and warehouse data."""

__version__ = "0.1.0"
