"""Population data: yearbook files, record search and edit requests."""
