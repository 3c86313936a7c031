"""Landfall: a Spark data warehouse of traveller arrivals, from raw ingestion to analytics."""

__version__ = "0.1.0"
