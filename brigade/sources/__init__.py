"""Table declarations, typed reads and storage locations."""
