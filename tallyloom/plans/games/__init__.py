"""Mobile game listings pipeline, from app store CSV ingestion to user rating prediction."""
