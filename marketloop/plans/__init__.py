"""Batch jobs that combine operators with stored tables and can be safely rerun after an interruption."""
