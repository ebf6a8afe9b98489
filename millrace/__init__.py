"""Lossless ingestion and analysis of factory sensor telemetry on Spark."""

__version__ = "0.1.0"
