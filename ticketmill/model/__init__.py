"""The ticket data model: documents, versions, custom fields and flattened rows."""
