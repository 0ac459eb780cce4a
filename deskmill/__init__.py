"""Contact-centre data loads and service analytics on Apache Spark."""

__version__ = "0.3.0"
