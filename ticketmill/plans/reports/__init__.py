"""Reports for help desk managers."""
