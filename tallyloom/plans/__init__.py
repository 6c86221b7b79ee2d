"""Jobs and reports, organized into one package per domain.

In each package, ``queries`` runs every job on a directory of input tables, and ``sql`` provides
independent DuckDB reference queries that the tests use to verify the results.
"""
