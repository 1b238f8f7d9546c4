"""Card-fraud analytics on Spark: from raw CSV records to a warehouse, reports and models."""

__version__ = "0.1.0"
