"""Load landed CSV files into data lake tables and register them in a SQL catalog, using Spark."""

__version__ = "0.1.0"
