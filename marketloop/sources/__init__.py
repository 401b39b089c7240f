"""Readers and writers for files, databases and the tables that jobs persist."""
