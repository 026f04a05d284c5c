"""Load and update the ticket table."""
