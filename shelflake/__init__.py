"""A retail data lake on Apache Spark: change data capture, medallion layers, history and data quality checks."""

__version__ = "0.1.0"
