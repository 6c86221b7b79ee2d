"""Star-schema warehouse and reports for movie ratings."""
