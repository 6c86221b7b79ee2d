"""A product catalog with nested reviews: ingestion, inventory and review reports, statistics."""
