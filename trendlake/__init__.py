"""Ingest, clean, analyse and publish trending-video charts with Apache Spark."""

__version__ = "0.1.0"
