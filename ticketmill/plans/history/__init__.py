"""History derived from the version log that the ticket table does not retain."""
