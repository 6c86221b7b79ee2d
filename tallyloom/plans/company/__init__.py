"""Pipelines for department, employee and project data exported from a document database."""
