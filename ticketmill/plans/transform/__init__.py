"""Flattening and cleaning documents and spreadsheet exports."""
