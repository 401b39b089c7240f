"""Spark jobs for an online marketplace: order ingestion, data marts, search, agent logs and sales signals."""

__version__ = "0.1.0"
