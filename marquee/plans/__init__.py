"""The film catalogue's models, ingest jobs, analytics and scheduled pipeline."""
