"""Extract changed tickets from the service to files."""
