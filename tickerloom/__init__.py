"""Daily stock-market data jobs on Apache Spark: ingest, clean, value, publish and analyse."""

__version__ = "0.1.0"
