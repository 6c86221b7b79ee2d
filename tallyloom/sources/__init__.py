"""Readers and writers for input tables, directories, the Spark catalog, JDBC, text and media."""
