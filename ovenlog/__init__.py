"""Production, quality and delivery analytics for food plants, on Apache Spark."""

__version__ = "0.1.0"
