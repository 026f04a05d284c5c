"""Data sources and sinks: files, tables, databases and the ticket service."""
