"""Ticketmill keeps a flat, clean table of help-desk tickets up to date with Spark."""

__version__ = "0.1.0"
