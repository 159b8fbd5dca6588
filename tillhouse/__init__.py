"""Transform raw retail sales exports into validated tables, metrics and a star schema on Spark."""

__version__ = "0.1.0"
